"""Dense surrogate keys ``start .. start + n - 1`` in the order of the rows' values.

A global ``row_number()`` sorts every row in a single task. Here the rows are dealt out by
ranges of their full order columns, sorted within each partition, and stored together with
their partition and position. The stored columns number the rows: a row's key is its
position plus the sizes of all earlier partitions, a table of one row per partition.

Because partition and position are stored, later reads may cut the files in any way and
still find every row with the same key, whatever happens to the cluster meanwhile. Because
they follow values alone, two runs over the same rows give the same keys. Rows equal in all
order columns are interchangeable. Ranges are sampled from the data, so neither a value held
by many rows nor a far outlier fills a partition, as long as the other columns tell rows apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import StoredCopy

PARTITION, POSITION = "_key_partition", "_key_position"


def store_in_order(df: DataFrame, order_by: list[str] | tuple[str, ...], keep: tuple[str, ...] = ("*",)) -> StoredCopy:
    """Stores the rows sorted by ``order_by``, NULLs last, with their partition and position.

    Only the columns in ``keep`` are stored, by default all.

    ``df`` is evaluated twice (its ranges are sampled first), so store costly rows before.
    """
    order = [F.col(c).asc_nulls_last() for c in order_by]
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).select(
        *keep,
        F.spark_partition_id().alias(PARTITION),
        # The lower 33 bits of the generated id count the rows of a partition.
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias(POSITION),
    )
    return StoredCopy(placed, "ordered")


def number_stored(stored: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Replaces the places written by :func:`store_in_order` with the key ``name``."""
    sizes = stored.groupBy(PARTITION).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(PARTITION).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(PARTITION, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    key = (F.col("_offset") + F.col(POSITION) + F.lit(start)).cast("long")
    return (
        stored.join(F.broadcast(offsets), PARTITION, "inner")
        .withColumn(name, key)
        .drop(PARTITION, POSITION, "_offset")
    )


def dealt(order_by: list[str] | tuple[str, ...], parts: int) -> Column:
    """The part, out of ``parts``, that a row is numbered in; it follows from the row's values."""
    return F.pmod(F.xxhash64(*order_by), F.lit(parts)).cast("int") if parts > 1 else F.lit(0)


def number_parts(
    df: DataFrame, name: str, order_by: list[str] | tuple[str, ...], parts: int, counts: DataFrame, start: int = 1
) -> DataFrame:
    """Adds the key ``name``, dense from ``start``, in a single pass over the rows.

    ``counts`` (part, n_rows) holds the rows of each part that :func:`dealt` deals them to, so a
    part's first key is known before its rows are sorted. Keys follow the order within a part;
    with a single part, that is the order of all rows.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("part", F.coalesce(F.sum("n_rows").over(before), F.lit(0)).alias("_offset"))
    order = [F.col(c).asc_nulls_last() for c in order_by]
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    placed = df.withColumn("part", dealt(order_by, parts)).withColumn("_place", place)
    key = (F.col("_offset") + F.col("_place") + F.lit(start - 1)).cast("long")
    return placed.join(offsets, "part").withColumn(name, key).drop("part", "_place", "_offset")


def surrogate_key(
    df: DataFrame, name: str, order_by: list[str] | tuple[str, ...], start: int = 1, keep: tuple[str, ...] = ("*",)
) -> DataFrame:
    """Stores the rows in order, or their columns in ``keep``, and adds ``name``, dense from ``start``."""
    return number_stored(store_in_order(df, order_by, keep).rows, name, start)
