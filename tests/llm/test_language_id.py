"""Held-out accuracy, mixed texts and the Viterbi pass against brute force."""

from __future__ import annotations

import itertools
import os

import numpy as np
from pyspark.sql import functions as F

from starmart.llm import jobs, language_id
from tests.llm.corpus import SCHEMA, odd_rows

ENGLISH = "the quick brown fox jumps over the lazy dog and then it runs through the wood with the others"
GERMAN = "der schnelle braune fuchs springt über den faulen hund und dann läuft er durch den wald mit anderen"
RUSSIAN = "быстрая лиса прыгает через ленивую собаку и потом бежит через лес"


def model() -> language_id.Model:
    return language_id.Model({"en": [ENGLISH] * 3, "de": [GERMAN] * 3, "ru": [RUSSIAN]})


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = jobs.document_languages(spark, folder).where("held_out").join(truth, "doc_id")
    right, total = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 200 and right > 0.97


def test_mixed_text_has_one_span_per_passage():
    text = f"{ENGLISH}. {GERMAN}. {RUSSIAN}!"
    [(main, share, spans)] = language_id.label(model(), [text])
    assert [s["lang"] for s in spans] == ["en", "de", "ru"]
    assert main == "de" and 0.3 < share < 0.5
    assert text[spans[2]["start"] : spans[2]["end"]] == RUSSIAN


def test_best_paths_match_brute_force():
    rng = np.random.default_rng(3)
    lengths = np.array([4, 0, 1, 5, 4])
    scores = rng.normal(0, 2, (lengths.sum(), 3)).astype(np.float32)
    got, at = language_id.best_paths(scores, lengths, 1.5), 0
    for n in lengths:
        part = scores[at : at + n]

        def value(path, part=part):
            return sum(part[i, k] for i, k in enumerate(path)) - 1.5 * sum(a != b for a, b in itertools.pairwise(path))

        best = max(map(value, itertools.product(range(3), repeat=int(n))))
        assert abs(value(got[at : at + n].tolist()) - best) < 1e-4
        at += n


def test_long_texts_are_scored_in_blocks(monkeypatch):
    text = f"{ENGLISH} {GERMAN} " * 20
    whole = language_id.label(model(), [text])
    monkeypatch.setattr(language_id, "BLOCK_CHARS", 500)
    assert language_id.label(model(), [text]) == whole


def test_odd_texts(spark, tmp_path):
    spark.createDataFrame(odd_rows(), SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.document_languages(spark, str(tmp_path)).collect()
    assert len(got) == len(odd_rows())
    for r in got:
        assert (r["lang_pred"] == "und") == (r["doc_id"] in (0, 1, 2, 3))
        assert 0 <= r["score"] <= 1


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "text", None)], SCHEMA.split(", source")[0])
    empty = language_id.fit(docs)
    assert [r["lang_pred"] for r in language_id.identify(docs, empty).collect()] == ["und"]
    assert language_id.identify(docs.where("false"), model()).count() == 0
    clash = docs.withColumn("score", F.lit(1)).withColumn("row", F.lit(2))
    assert language_id.identify(clash, model()).select("row.*").columns == clash.columns
