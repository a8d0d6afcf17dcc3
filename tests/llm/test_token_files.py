"""Token files give back the ids that the tokenizers library makes."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm import jobs, token_files
from tests.llm.corpus import SCHEMA, odd_rows


@pytest.mark.parametrize("n", [0, 1, 3, 4, 5, 1000])
def test_round_trip_of_numbers(n):
    rng = np.random.default_rng(n)
    values = (rng.integers(0, 2**32, n) >> rng.integers(0, 32, n)).astype(np.uint32)
    control, data = token_files.pack(values)
    assert len(control) == -(-n // 4)
    assert token_files.unpack(control, data, n).tolist() == values.tolist()


def test_documents(spark, tmp_path, monkeypatch):
    rows = odd_rows()[:-2]
    spark.createDataFrame(rows[::-1], SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want, start = [], 0
    for doc_id, text, *_ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in jobs.document_token_files(spark, str(tmp_path)).collect()) == want


def test_repeated_keys_and_empty_tables(spark, tmp_path):
    path = jobs.vocabulary_path()
    for name, rows in (("odd", odd_rows()), ("none", [])):
        token_files.write(spark.createDataFrame(rows, SCHEMA), f"{tmp_path}/{name}", path, 2)
        got = token_files.read(spark, f"{tmp_path}/{name}").collect()
        assert len(got) == len(rows)
        ends = 0
        for r in sorted(got, key=lambda r: r["start"]):
            assert r["start"] == ends
            ends += len(r["ids"]) // 4
