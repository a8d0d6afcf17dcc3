"""Benchmark passages against a search over all windows in plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

from starmart.llm import decontamination, jobs
from tests.llm.corpus import PASSAGE, SCHEMA, odd_rows, prose

ITEMS = [
    (1, "Grey herons: stood ALONG the cold river-bank while nobody on the bridge looked"),
    (2, PASSAGE),
    (3, None),
    (4, "..."),
    (5, "Three"),
    (6, "and again, and"),
    (10, prose(3, 40)),
    (11, prose(3, 40)),
    (12, "Ünï cödé K"),
]


def plain_words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_hits(text: str | None) -> tuple[int, set[int], list[str]]:
    words, hit, items = plain_words(text), set(), set()
    for item, passage in ITEMS:
        w = plain_words(passage)
        n = min(10, len(w))
        windows = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if w else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in windows:
                hit.update(range(i, i + n))
                items.add(str(item))
    return len(words), hit, sorted(items)


def test_documents(spark, tmp_path):
    rows = odd_rows() + [(90, prose(3, 40) + " grey herons stood along", "en", "s", 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    want = Counter()
    for doc_id, text, *_ in rows:
        n, hit, items = plain_hits(text)
        digest = hashlib.sha256(",".join(items).encode()).hexdigest()
        want[(doc_id, n, len(hit), len(items), digest, bool(hit))] += 1
    assert Counter(tuple(r) for r in jobs.document_contamination(spark, str(tmp_path)).collect()) == want


def test_large_benchmarks_are_not_broadcast(spark, monkeypatch):
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    want = sorted(map(str, decontamination.find_hits(docs, items).collect()))
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", 0)
    assert sorted(map(str, decontamination.find_hits(docs, items).collect())) == want


def test_removal(spark):
    docs = spark.createDataFrame(
        [(1, f"Start here. {PASSAGE}! The end.", "a"), (2, "clean words", "b"), (3, None, "c"), (4, PASSAGE, "d")],
        "doc_id long, text string, hits string",
    )
    items = spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")
    assert sorted(r["doc_id"] for r in decontamination.remove_documents(docs, items).collect()) == [2, 3]
    cut = {r["doc_id"]: r["text"] for r in decontamination.remove_passages(docs, items).collect()}
    assert cut == {1: "Start here! The end.", 2: "clean words", 3: None, 4: ""}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.remove_documents(docs, items).count() == 1
    assert decontamination.with_hits(docs.where("false"), items).count() == 0
