"""Bringing the stored daily facts up to date with lines and headers loaded since.

A newly loaded line or header changes only the day of its order, however old that day is.
A refresh computes those days again from all lines loaded so far and keeps the stored rows
of the others. It reads the stored fact and writes the next version beside it, so it can be
stopped and run again, and the same loads applied twice change nothing.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import specs
from ..operators.joins import date_key_lookup, dimension_filter
from .facts import fact_rows

DAILY_FACTS = ("fact_supplier_purchases", "fact_product_sales", "fact_customer_sales")


def loaded_sources(sources: dict[str, DataFrame], before: datetime.datetime | None = None) -> dict[str, DataFrame]:
    """The feeds with only the lines and headers loaded so far, or before a time.

    Loads without a time do not count. A header sent again counts once.
    """
    arrived = F.col("loaded_at").isNotNull() if before is None else F.col("loaded_at") < F.lit(before).cast("timestamp_ntz")
    headers = dimension_filter(sources["order_headers"], sources["header_loads"].where(arrived), "order_id")
    return {**sources, "order_details": sources["line_loads"].where(arrived), "order_headers": headers}


def changed_days(sources: dict[str, DataFrame], since: datetime.datetime, dim_date: DataFrame) -> DataFrame:
    """Calendar keys of the days whose orders got lines or a header at ``since`` or later."""
    late = F.col("loaded_at") >= F.lit(since).cast("timestamp_ntz")
    orders = [sources[log].where(late).select("order_id") for log in ("line_loads", "header_loads")]
    headers = dimension_filter(sources["order_headers"], orders[0].union(orders[1]), "order_id")
    return date_key_lookup(headers.select("order_date"), dim_date).distinct()


def refreshed(
    name: str, stored: DataFrame, sources: dict[str, DataFrame], days: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """The fact's next version: the given days computed again, the others as stored."""
    dates = dimension_filter(dim_date, days, "date_id").select(F.col("date").alias("order_date"))
    loaded = loaded_sources(sources)
    loaded["order_headers"] = dimension_filter(loaded["order_headers"], dates, "order_date")
    again = fact_rows(name, loaded, dim_date).select(*stored.columns)
    return stored.join(days, "date_id", "left_anti").select(*stored.columns).union(again)


def changes(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """How many groups of a fact were inserted, updated or left, with their amounts before and after."""
    spec = specs.TABLES[name]
    keys = ["date_id", next(fk.column for fk in spec.foreign_keys if fk.column != "date_id")]
    measures = F.struct(*[c for c in before.columns if c not in keys])
    both = before.select(*keys, measures.alias("old"), F.lit(None).alias("new")).union(
        after.select(*keys, F.lit(None).alias("old"), measures.alias("new"))
    )
    groups = both.groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    change = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("old").eqNullSafe(F.col("new")), "unchanged")
        .otherwise("updated")
    )
    amount = specs.FACT_AMOUNT[name]
    return groups.groupBy(F.lit(name).alias("fact_name"), change.alias("change")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(f"old.{amount}").cast("decimal(20,2)").alias("amount_before"),
        F.sum(f"new.{amount}").cast("decimal(20,2)").alias("amount_after"),
    )
