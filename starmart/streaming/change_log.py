"""Tables of groups whose values change, kept as a compacted table and a log of changes.

Each micro-batch brings the groups whose values changed, each with its full current value. The
log appends them with the number of their batch, and a reader takes the latest value of each
group. :func:`add` makes the current values of sums from the stored ones and a batch's own rows.

Every ``COMPACT_AFTER`` batches the current rows are written to a table of their own, a new
version, and later changes go to an empty log beside it. A reader takes the newest version
and its log, so it reads the size of the result and a bounded number of batches, however
many came before.

A load can stop at any point. A version counts only once its row stands in the small table
of versions, which is written last, in one file. Until then the older version and its log
hold everything. A replayed batch appends the same values under the same number again, which
alters no result. Versions are never changed or removed here, so running readers are safe;
folders of versions older than any reader can be deleted by whoever owns the storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from .batch_table import read_or_empty

BATCH = "batch"
#: Batches in a log before its rows are compacted.
COMPACT_AFTER = 50

#: ``since`` is the first batch of the version's own log; ``rows`` the folder of its compacted table.
_VERSIONS = StructType().add("since", LongType()).add("rows", StringType())


def _newest(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """First batch and compacted folder of the newest version; (0, None) before the first compaction."""
    found = read_or_empty(spark, f"{path}/versions", _VERSIONS).agg(F.max_by("rows", "since"), F.max("since")).first()
    return (0, None) if found[1] is None else (found[1], found[0])


def _stored(
    spark: SparkSession, path: str, version: tuple[int, str | None], schema: StructType, before: int | None = None
) -> DataFrame:
    """All stored values of each group with the number of their batch, -1 for compacted ones."""
    since, compacted = version
    logged = StructType([*schema.fields]).add(BATCH, LongType())
    rows = read_or_empty(spark, f"{path}/changes-{since}", logged)
    if before is not None:
        rows = rows.where(F.col(BATCH) < before)
    if compacted is not None:
        old = spark.read.schema(schema).parquet(f"{path}/{compacted}")
        rows = rows.unionByName(old.withColumn(BATCH, F.lit(-1).cast("long")))
    return rows


def _values(schema: StructType, keys: list[str]) -> list[str]:
    return [n for n in schema.fieldNames() if n not in keys]


def _current(
    spark: SparkSession, path: str, version: tuple[int, str | None], schema: StructType, keys: list[str]
) -> DataFrame:
    latest_values = [F.max_by(v, BATCH).alias(v) for v in _values(schema, keys)]
    rows = _stored(spark, path, version, schema)
    return rows.groupBy(*keys).agg(*latest_values).select(*schema.fieldNames())


def append(
    changes: DataFrame,
    batch_id: int,
    path: str,
    schema: StructType,
    keys: list[str],
    compact_after: int = COMPACT_AFTER,
) -> None:
    """Adds the changed groups of one micro-batch, after compacting a log that is full.

    Batches come in order, from one stream; the last one may come again after a stop.
    """
    spark = changes.sparkSession
    version = _newest(spark, path)
    if batch_id >= version[0] + compact_after:
        rows = f"rows-{batch_id}-{uuid.uuid4().hex[:10]}"
        _current(spark, path, version, schema, keys).write.parquet(f"{path}/{rows}")
        named = spark.createDataFrame([(batch_id, rows)], _VERSIONS)
        named.coalesce(1).write.mode("append").parquet(f"{path}/versions")
        version = (batch_id, rows)
    logged = changes.select(*schema.fieldNames(), F.lit(batch_id).cast("long").alias(BATCH))
    logged.write.mode("append").parquet(f"{path}/changes-{version[0]}")


def add(rows: DataFrame, batch_id: int, path: str, schema: StructType, keys: list[str]) -> None:
    """Adds the values in one micro-batch's rows to the stored sums of their groups.

    Only groups in ``rows`` are written, and a batch without rows reads and writes nothing. New rows
    and stored sums meet in a single aggregation. What a stopped run of the same batch left in the
    log is not counted.
    """
    if rows.isEmpty():
        return
    spark = rows.sparkSession
    stored = _stored(spark, path, _newest(spark, path), schema, before=batch_id)
    values = _values(schema, keys)
    sums = [F.sum(v).alias(v) for v in values]
    if stored.isEmpty():
        totals = rows.groupBy(*keys).agg(*sums)
    else:
        before = stored.select(*keys, BATCH, *[F.col(v).alias(f"_{v}") for v in values])
        both = rows.withColumn("_new", F.lit(True)).unionByName(before, allowMissingColumns=True)
        latest_values = [F.max_by(f"_{v}", BATCH).alias(f"_{v}") for v in values]
        grouped = both.groupBy(*keys).agg(*sums, *latest_values, F.bool_or("_new").alias("_new")).where("_new")
        added = [F.coalesce(F.col(v) + F.col(f"_{v}"), v, f"_{v}").alias(v) for v in values]
        totals = grouped.select(*keys, *added)
    changed = totals.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    append(changed, batch_id, path, schema, keys)


def latest(spark: SparkSession, path: str, schema: StructType, keys: list[str]) -> DataFrame:
    """The current row of each group (empty before the first batch).

    NULL is a key value like any other. Every value column is aggregated on its own, which
    keeps the aggregation hashed and lets tasks drop outdated rows before the shuffle.
    """
    return _current(spark, path, _newest(spark, path), schema, keys)
