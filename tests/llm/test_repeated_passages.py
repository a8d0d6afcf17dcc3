"""Repeated passages against a count of all strings."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starmart.llm import jobs, repeated_passages, suffix_intervals
from tests.llm.corpus import SCHEMA, odd_rows, prose


def plain_removal(texts: list[str | None], length: int) -> list[tuple[int, int, int, str]]:
    """(bytes, removed, spans, digest of the rest) by counting every string."""
    raws = [(t or "").encode() for t in texts]
    count = Counter(raw[i : i + length] for raw in raws for i in range(len(raw) - length + 1))
    out = []
    for raw in raws:
        gone = bytearray(len(raw))
        for i in range(len(raw) - length + 1):
            if count[raw[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def plain_repeats(pieces: list[bytes], least: int) -> dict[bytes, set[int]]:
    """Each repeated string that gets rarer with any byte more on either side, with its places."""
    places: dict[bytes, set[int]] = {}
    begin = 0
    for p in pieces:
        for i in range(len(p)):
            for j in range(i + least, len(p) + 1):
                places.setdefault(p[i:j], set()).add(begin + i)
        begin += len(p)
    text = b"".join(pieces)
    ends = np.repeat(np.cumsum([len(p) for p in pieces]), [len(p) for p in pieces])
    starts = {int(e) for e in np.cumsum([0, *map(len, pieces)])}
    out = {}
    for s, at in places.items():
        left = {("edge", i) if i in starts else text[i - 1] for i in at}
        right = {("edge", i) if i + len(s) == ends[i] else text[i + len(s)] for i in at}
        if len(at) > 1 and len(left) > 1 and len(right) > 1:
            out[s] = at
    return out


@given(st.lists(st.text("ab", min_size=1, max_size=25), min_size=1, max_size=5))
def test_maximal_repeats(texts):
    pieces = [t.encode() for t in texts]
    size = np.array([len(p) for p in pieces])
    text, end = np.frombuffer(b"".join(pieces), np.uint8), np.repeat(np.cumsum(size), size)
    found = suffix_intervals.maximal_repeats(text, end, suffix_intervals.Hashes(2))
    got = {}
    for length, places in found:
        s = text[places[0] : places[0] + length].tobytes()
        assert s not in got
        got[s] = set(places.tolist())
    assert got == plain_repeats(pieces, 2)


def shared_passages(seed: int) -> list[str]:
    """Made-up texts that share passages of all lengths, also with themselves, and near copies."""
    r = random.Random(seed)
    passages = [prose(1000 + seed * 10 + i, 60 + 20 * i) for i in range(6)]
    texts = []
    for i in range(120):
        parts = [prose(seed * 1000 + i, r.randint(1, 80))]
        for _ in range(r.randint(0, 3)):
            p = r.choice(passages)
            a = r.randrange(len(p) // 2)
            parts += [p[a : r.randint(a, len(p))], prose(r.random(), r.randint(0, 30))]
        texts.append(" ".join(parts))
    near = prose(seed, 400)
    for _ in range(30):
        at = r.randrange(len(near))
        texts.append(near[:at] + "é#" + near[at + 1 :])
    return texts


@pytest.mark.parametrize(("seed", "gathered", "block"), [(1, 500, 1_000_000), (2, 3, 1_000_000), (3, 12, 5_000)])
def test_shared_passages(spark, monkeypatch, seed, gathered, block):
    """Also with few pieces per task, and with buffers that cut texts."""
    monkeypatch.setattr(repeated_passages, "GATHERED", gathered)
    monkeypatch.setattr(repeated_passages, "BLOCK", block)
    texts = shared_passages(seed)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r["row"]["doc_id"]: r for r in repeated_passages.remove_repeats(frame).collect()}
    for i, (n, removed, spans, digest) in enumerate(plain_removal(texts, repeated_passages.LENGTH)):
        kept = bytes(got[i]["kept"])
        assert (n - len(kept), len(got[i]["removed"])) == (removed, spans)
        assert hashlib.sha256(kept).hexdigest() == digest


def test_documents(spark, tmp_path):
    """Nulls, short and very long texts, short patterns, repeated rows and keys."""
    rows = [*odd_rows(), (50, "ab" * 6_000, None, None, None), (51, prose(7) + "ab" * 250, None, None, None), (52, "c" * 401, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    want = Counter((r[0], *x) for r, x in zip(rows, plain_removal([r[1] for r in rows], 400), strict=True))
    assert Counter(tuple(r) for r in jobs.document_repeats(spark, str(tmp_path)).collect()) == want


def test_empty_table_and_clashing_columns(spark):
    frame = spark.createDataFrame([(1, "x")], "place long, text string").selectExpr("*", "2 as bytes", "3 as spans")
    assert repeated_passages.remove_repeats(frame).first()["row"].asDict() == {"place": 1, "text": "x", "bytes": 2, "spans": 3}
    assert repeated_passages.remove_repeats(frame.limit(0)).count() == 0
