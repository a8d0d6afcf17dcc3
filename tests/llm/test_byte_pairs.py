"""Token ids equal those of the tokenizers library, and decode to the same text."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from starmart.llm import byte_pairs, jobs
from tests.llm.corpus import SCHEMA, odd_rows

PARTS = ["'", "s", "t", "re", "ll", " ", "  ", "\n", "é", "1", "²", "!", "a", "The", "中", "\xa0", "́", "\x1f", "\x85", "#"]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


def random_texts() -> list[str]:
    r = random.Random(5)
    return ["".join(r.choices(PARTS, k=r.randint(0, 15))) for _ in range(2000)]


def test_ids_equal_the_library(path, library):
    texts = random_texts() + [t or "" for _, t, *_ in odd_rows()]
    encoder = byte_pairs.encoder(path)
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text[:80]
        assert encoder.vocabulary.text.join(ids).decode() == text


def test_clashing_piece_hashes_are_caught(path, library, monkeypatch):
    encoder = byte_pairs.Encoder(byte_pairs.Vocabulary(path))
    monkeypatch.setattr(encoder, "_fingerprints", lambda points, first, end: end - first)
    texts = ["one two six", "cat dog"]
    assert [x.tolist() for x in encoder.encode(texts)] == [library.encode(t).ids for t in texts]


def test_digests_per_document(spark, tmp_path, library):
    rows = odd_rows()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(tuple(r) for r in jobs.document_tokens(spark, str(tmp_path)).collect())
    want = []
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        listed = ",".join(map(str, ids))
        want.append((doc_id, len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in (listed, decoded))))
    assert got == sorted(want)
