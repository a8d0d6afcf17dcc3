"""Shards against a scalar jump hash; slots without gaps; growth moves rows to the new shard only."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import jobs, sharding
from tests.llm.corpus import SCHEMA, odd_rows


def jump(key: int, shards: int) -> int:
    at, ahead = -1, 0
    while ahead < shards:
        at = ahead
        key = (key * 2862933555777941757 + 1) % (1 << 64)
        ahead = int((at + 1) * (2**31 / ((key >> 33) + 1)))
    return at


def test_jump_hash():
    keys = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 500)
    for shards in (1, 2, 7, 40, 1000):
        assert sharding.jump_hash(keys, shards).tolist() == [jump(int(k) % 2**64, shards) for k in keys]


def test_growth_moves_few_rows(spark):
    rows = spark.range(20_000).select(
        sharding.shard_of(F.col("id"), 40).alias("a"), sharding.shard_of(F.col("id"), 41).alias("b")
    ).collect()
    moved = [r for r in rows if r["a"] != r["b"]]
    assert all(r["b"] == 40 for r in moved)
    assert 350 < len(moved) < 650
    assert max(Counter(r["a"] for r in rows).values()) < 650


def test_slots_of_odd_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "SLOT_ROWS", 1)
    spark.createDataFrame(odd_rows() + [(None, "x", None, None, 0)], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    slots = defaultdict(list)
    got = jobs.document_shards(spark, str(tmp_path)).collect()
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert len(got) == len(odd_rows()) + 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_written_shards_hold_all_rows(spark, tmp_path):
    docs = spark.range(500).withColumn("text", F.lit("t"))
    sharding.write_shards(docs, "id", 4, f"{tmp_path}/out", files_per_shard=2)
    back = spark.read.parquet(f"{tmp_path}/out")
    assert back.select("id").distinct().count() == 500
    assert back.where(F.col("shard") != sharding.shard_of(F.col("id"), 4)).count() == 0


def test_empty_table(spark):
    rows = spark.createDataFrame([], "doc_id long, shard int")
    assert sharding.number_slots(rows, ["doc_id"]).count() == 0


def test_other_columns_stay(spark):
    rows = spark.range(50).selectExpr("id", "cast(id % 3 as int) as shard", "id + 1 as bucket", "id + 2 as within", "id + 3 as first")
    got = sharding.number_slots(rows, ["id"]).collect()
    assert {(r["id"], r["bucket"] - 1, r["within"] - 2, r["first"] - 3) for r in got} == {(i, i, i, i) for i in range(50)}
    with pytest.raises(ValueError, match="shard"):
        sharding.write_shards(rows, "id", 4, "unused")


def test_result_against_plain_code(spark, tmp_path):
    rows = odd_rows()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in jobs.document_shards(spark, str(tmp_path)).collect())
    raws = [(r[0], (r[1] or "").encode()) for r in rows]
    assert got == Counter((key, len(raw) + 16, zlib.crc32(raw)) for key, raw in raws)
    for r in jobs.document_shards(spark, str(tmp_path)).collect():
        assert r["grown_shard"] in (r["shard"], 40)
