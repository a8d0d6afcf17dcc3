"""Calendar functions: order-date bounds, the daily spine and its attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def date_bounds(orders: DataFrame, col: str = "order_date") -> DataFrame:
    """One row ``(lo, hi)``: the smallest and largest non-NULL date.

    A single global aggregate: every task reduces its rows to a partial min and max,
    and only those partials meet in one task. Both are NULL when no row has a date.
    """
    return orders.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))


def date_spine(bounds: DataFrame) -> DataFrame:
    """Every day from ``lo`` to ``hi``, both included; no rows when ``lo`` is NULL.

    The bounds row is expanded with ``sequence``; the calendar has one row per day, so
    its size is bounded by the span of the dates (at most 3.65 million rows).
    """
    days = F.sequence(F.col("lo"), F.col("hi"), F.expr("INTERVAL 1 DAY"))
    return bounds.where(F.col("lo").isNotNull()).select(F.explode(days).alias("date"))


def week_of_year(c: Column) -> Column:
    """ISO-8601 week number (weeks start on Monday; week 1 holds the first Thursday)."""
    return F.weekofyear(c)


def date_parts(df: DataFrame, col: str = "date") -> DataFrame:
    """Adds day, month, calendar year, quarter and ISO week of ``col``.

    The year stays the calendar year even where the ISO week belongs to the
    neighbouring year: 2024-12-30 is year 2024, week 1.
    """
    d = F.col(col)
    return df.select(
        d.alias(col),
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        week_of_year(d).alias("week_of_year"),
    )
