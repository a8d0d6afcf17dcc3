"""Scheduled refreshes of the continuous loads: process what has arrived, then stop.

Each function runs its chain of streaming queries with an ``availableNow`` trigger
over the files present in the feed folders, and returns the resulting rows.
Calling it again later, with the same ``root``, takes only the files added since:
the checkpoints under ``root`` carry the progress and the state from run to run,
so a refresh interrupted at any point is simply run again. For a continuously
running load, start the same queries from :mod:`starmart.streaming.loads` with a
processing-time trigger instead.

``root`` is a folder on shared storage owned by the load; ``lines_dir`` and
``headers_dir`` are the folders the order system drops line and header files into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import loads


def _dated(spark: SparkSession, lines_dir: str, headers_dir: str, root: str, max_files: int | None) -> str:
    out = loads.StreamFolder(f"{root}/dated_lines")
    loads.run_to_end(loads.start_dated_lines(spark, lines_dir, headers_dir, out, max_files=max_files))
    return out.table


def refresh_snapshot(spark: SparkSession, lines_dir: str, root: str, max_files: int | None = None) -> DataFrame:
    """Appends new line files to the line snapshot; returns the snapshot."""
    out = loads.StreamFolder(f"{root}/staging_order_details")
    loads.run_to_end(loads.start_snapshot(spark, lines_dir, out, max_files=max_files))
    return loads.read_snapshot(spark, out)


def refresh_fact_sales(
    spark: SparkSession,
    lines_dir: str,
    headers_dir: str,
    dims: dict[str, DataFrame],
    root: str,
    max_files: int | None = None,
) -> DataFrame:
    """Joins new lines and headers and appends their sales fact rows; returns the fact."""
    dated = _dated(spark, lines_dir, headers_dir, root, max_files)
    out = loads.StreamFolder(f"{root}/fact_sales")
    loads.run_to_end(loads.start_fact_sales(spark, dated, dims, out))
    return loads.read_fact_sales(spark, out)


def refresh_product_sales(
    spark: SparkSession,
    lines_dir: str,
    headers_dir: str,
    products: DataFrame,
    root: str,
    max_files: int | None = None,
) -> DataFrame:
    """Updates the daily product quantities and revenue; returns them."""
    dated = _dated(spark, lines_dir, headers_dir, root, max_files)
    totals = loads.StreamFolder(f"{root}/product_totals")
    loads.run_to_end(loads.start_product_totals(spark, dated, totals))
    return loads.daily_product_sales(spark, totals, products)


def refresh_customer_sales(
    spark: SparkSession,
    lines_dir: str,
    headers_dir: str,
    customers: DataFrame,
    root: str,
    max_files: int | None = None,
) -> DataFrame:
    """Updates the daily customer revenue, quantity and order count; returns them."""
    dated = _dated(spark, lines_dir, headers_dir, root, max_files)
    totals = loads.StreamFolder(f"{root}/order_totals")
    loads.run_to_end(loads.start_order_totals(spark, dated, totals))
    return loads.daily_customer_sales(spark, totals, customers)


def refresh_supplier_purchases(
    spark: SparkSession,
    lines_dir: str,
    headers_dir: str,
    products: DataFrame,
    root: str,
    max_files: int | None = None,
) -> DataFrame:
    """Updates the daily supplier revenue and distinct products; returns them."""
    dated = _dated(spark, lines_dir, headers_dir, root, max_files)
    totals = loads.StreamFolder(f"{root}/product_totals")
    loads.run_to_end(loads.start_product_totals(spark, dated, totals))
    return loads.daily_supplier_purchases(spark, totals, products)
