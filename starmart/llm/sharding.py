"""Dealing documents to shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone, without any table of
shards. When shards are appended, only the rows that go to the new ones move.

Rows with a null key go to the shard of the null hash. Repeated keys share a shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows numbered by one task, about.
SLOT_ROWS = 200_000
BROADCAST_ROWS = 1_000_000


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key.

    Each key jumps from shard to shard ahead, by steps drawn from a generator seeded with
    the key, and stays on the last shard before it would leave the range.
    """
    state = keys.astype(np.uint64)
    shard = np.zeros(keys.size, np.int64)
    ahead = np.zeros(keys.size, np.int64)
    live = np.arange(keys.size)
    while live.size:
        shard[live] = ahead[live]
        state[live] = state[live] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[live] >> np.uint64(33)).astype(np.float64) + 1
        ahead[live] = ((shard[live] + 1) * (2.0**31 / draw)).astype(np.int64)
        live = live[ahead[live] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.pandas_udf("int")
    def jump(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(np.int64), shards))

    return jump(F.xxhash64(key))


def number_slots(sharded: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``slot``: the row's place in its ``shard``, from 0 without gaps.

    Each shard is cut into buckets by a hash of the ``order`` columns, so that no task
    numbers a whole shard; a bucket's first place is the number of rows in those before it.
    ``sharded`` is read twice. Its other columns may have any name but ``slot``.
    """
    if "slot" in sharded.columns:
        raise ValueError("the rows already have a column named slot")
    counts = sharded.groupBy("shard").count().agg(F.max("count"), F.count("*")).first()
    buckets = max(1, (counts[0] or 0) // SLOT_ROWS)
    bucket = F.pmod(F.xxhash64(*order), F.lit(buckets)).alias("bucket")
    rows = sharded.select(F.struct(*sharded.columns).alias("row"), "shard", bucket)
    sizes = rows.groupBy("shard", "bucket").count()
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    if buckets * counts[1] <= BROADCAST_ROWS:
        firsts = F.broadcast(firsts)
    within = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy(*[f"row.{c}" for c in order]))
    placed = rows.withColumn("within", within - 1).join(firsts, ["shard", "bucket"])
    return placed.select("row.*", (F.col("first") + F.col("within")).cast("long").alias("slot"))


def write_shards(docs: DataFrame, key: str, shards: int, path: str, files_per_shard: int = 1) -> None:
    """Writes the rows as Parquet, one folder ``shard=N`` per shard, by several tasks each.

    ``docs`` may not have a column named ``shard`` itself.
    """
    if "shard" in docs.columns:
        raise ValueError("the rows already have a column named shard")
    salt = F.pmod(F.xxhash64(*docs.columns), F.lit(files_per_shard))
    dealt = docs.withColumn("shard", shard_of(F.col(key), shards))
    dealt.repartition(shards * files_per_shard, "shard", salt).write.partitionBy("shard").parquet(path)
