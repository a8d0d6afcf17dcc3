"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import hard_negatives, jobs


def plain(rows: list[tuple], every: int) -> set[tuple]:
    """Negatives by sorting all rows for each anchor."""
    width = max((len(v) for *_, v in rows), default=0)
    ids = [i for i, *_ in rows]
    x = np.array([v + [0] * (width - len(v)) for *_, v in rows], np.int64).reshape(len(rows), width)
    out = set()
    for a, (anchor, label, _) in enumerate(rows):
        if anchor % every:
            continue
        score = (x @ x[a]).tolist()
        order = sorted(range(len(rows)), key=lambda r: (-score[r], ids[r]))
        for p in [r for r in order if r != a and rows[r][1] == label][:5]:
            fits = [r for r in order if rows[r][1] != label and 50 * score[p] <= 100 * score[r] <= 95 * score[p]]
            out |= {(anchor, ids[p], k + 1, ids[r], score[p], score[r]) for k, r in enumerate(fits[:3])}
    return out


def clustered(n: int, seed: int) -> list[tuple]:
    """Vectors around a few centres, some under another centre's label, with ties and zeros."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 30, (4, 20))
    rows = []
    for i in range(n):
        c = rng.integers(4)
        v = np.floor(centres[c] + rng.normal(0, 12, 20)).tolist()
        rows.append((i, int(c if rng.random() < 0.8 else rng.integers(5)), v))
    rows[7] = (7, 1, [0.0] * 20)
    rows[11:14] = [(i, 2, rows[10][2]) for i in (11, 12, 13)]
    return rows


SCHEMA = "id long, label long, vector array<double>"


@pytest.mark.parametrize("seed", [1, 2])
def test_all_pairs(spark, monkeypatch, seed):
    """Several blocks of rows and of anchors, so that their results have to be merged."""
    monkeypatch.setattr(hard_negatives, "ROWS", 150)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 30)
    rows = clustered(700, seed)
    got = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("id") % 5 == 0)
    assert {tuple(r) for r in got.collect()} == plain(rows, 5)


def test_odd_rows(spark):
    """Rows with gaps take no part, short vectors count as filled up; other columns don't matter."""
    rows = [(i, i % 3, [float(i % 7), float(i % 5), 3.0][: 1 + i % 3]) for i in range(60)]
    bad = [(60, None, [1.0]), (65, 1, None), (70, 1, [None]), (75, 1, [float("nan")]), (80, 1, [float("inf")]), (85, 1, [])]
    frame = spark.createDataFrame(rows + bad, SCHEMA).withColumn("place", F.lit("x")).withColumn("anchor", F.lit(1))
    got = hard_negatives.mine(frame, F.col("id") % 5 == 0).collect()
    assert {tuple(r) for r in got} == plain(rows, 5)
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_table_of_vectors(spark, small_dir):
    got = {tuple(r) for r in jobs.vector_hard_negatives(spark, small_dir).collect()}
    rows = []
    for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").collect():
        label = (r["label"] + 1) % 10 if r["vec_id"] % 7 == 0 else r["label"]
        rows.append((r["vec_id"], label, [int(np.floor(256 * x)) for x in r["embedding"]]))
    assert got == plain(rows, 50)


def test_anchors_are_not_sent_through_the_driver(spark, capsys):
    """Packed blocks are few rows but large ones, however small Spark takes their tables to be."""
    rows = spark.createDataFrame(clustered(60, 3), SCHEMA).withColumn("place", F.col("id"))
    blocks = hard_negatives.pack(rows.withColumn("targets", F.array().cast("array<double>")), 30)
    hard_negatives.compared(blocks, blocks, 2, None).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan
