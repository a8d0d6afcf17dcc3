"""Joins that attach headers, calendar keys and dimension attributes to order lines.

Every join here is an inner equi-join on one column (or a semi join, which only
filters), so a NULL or unmatched key drops the line, and repeated lines stay
repeated. No join hint is given: Spark broadcasts a side only when its measured or
estimated size is below ``spark.sql.autoBroadcastJoinThreshold`` and otherwise
shuffles both sides, with AQE splitting skewed partitions (a hot product or customer).
Dimensions are joined to each other before they meet the lines, so the line-sized
data goes through as few shuffles as possible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE_COLUMNS = ("order_id", "product_id", "unit_price", "quantity", "discount")
HEADER_COLUMNS = ("customer_id", "employee_id", "order_date", "ship_via")


def order_lines(details: DataFrame, headers: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Attaches each line's order header; lines of unknown orders drop.

    Output: the five line columns, then customer_id, employee_id, order_date and
    ship_via from the header (a NULL order date is kept), and its ``extra`` columns.
    """
    h = headers.select("order_id", *HEADER_COLUMNS, *extra)
    lines = details.select(*LINE_COLUMNS)
    return lines.join(h, "order_id", "inner").select(*LINE_COLUMNS, *HEADER_COLUMNS, *extra)


def calendar_start(dim_date: DataFrame) -> tuple:
    """Scalar subqueries for the first and last day of a calendar."""
    b = dim_date.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    return b.select("lo").scalar(), b.select("hi").scalar()


def date_key_lookup(df: DataFrame, dim_date: DataFrame, on: str = "order_date") -> DataFrame:
    """Replaces the date ``on`` by the calendar's surrogate key ``date_id``.

    The calendar numbers its consecutive days from 1, so the key of a day is its
    distance from the calendar's first day plus one. The lookup therefore needs the
    calendar's first and last day only (two scalar subqueries) instead of a join:
    lines keep their partitioning and no calendar is broadcast. Rows whose date is
    NULL or outside the calendar drop, as an inner join would drop them.
    """
    lo, hi = calendar_start(dim_date)
    d = F.col(on)
    keyed = df.where(d.isNotNull() & (d >= lo) & (d <= hi)).withColumn(
        "date_id", (F.datediff(d, lo) + 1).cast("int")
    )
    return keyed.drop(on)


def line_supplier_lookup(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Adds each line's supplier from the products; unknown or NULL products drop."""
    p = products.select("product_id", "supplier_id")
    return lines.join(p, "product_id", "inner")


def dimension_filter(df: DataFrame, dim: DataFrame, on: str, dim_key: str | None = None) -> DataFrame:
    """Keeps rows whose ``on`` matches a key of ``dim`` exactly, adding no column.

    A left semi join never multiplies a row, whether or not the key is unique.
    """
    keys = dim.select(F.col(dim_key or on).alias(on))
    return df.join(keys, on, "left_semi")


def mark_known(df: DataFrame, on: str, dim: DataFrame, dim_key: str, name: str) -> DataFrame:
    """Adds the column ``name``: true where ``on`` matches a key of ``dim``, else NULL."""
    present = dim.select(F.col(dim_key).alias(on)).distinct().withColumn(name, F.lit(True))
    return df.join(present, on, "left")


def resolved_headers(
    headers: DataFrame,
    customers: DataFrame,
    employees: DataFrame,
    shippers: DataFrame,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Order headers whose customer, employee and shipper all exist.

    Header-sized work: three semi joins on the headers, before they meet the lines.
    """
    h = headers.select("order_id", *HEADER_COLUMNS, *extra)
    h = dimension_filter(h, customers, "customer_id")
    h = dimension_filter(h, employees, "employee_id")
    h = dimension_filter(h, shippers, "ship_via", "shipper_id")
    return h


def product_attributes(products: DataFrame) -> DataFrame:
    return products.select("product_id", "category_id", "supplier_id")


def star_join(
    details: DataFrame,
    headers: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    employees: DataFrame,
    shippers: DataFrame,
) -> DataFrame:
    """Resolves customer, product, employee and shipper of each order line.

    Any NULL or unknown key drops the line. Adds the product's category_id and
    supplier_id; ship_via becomes shipper_id. Customers, employees and shippers are
    resolved on the headers, so only orders and products are joined at line scale.
    """
    out = order_lines(details, resolved_headers(headers, customers, employees, shippers))
    out = out.join(product_attributes(products), "product_id", "inner")
    return out.select(
        "order_id",
        "order_date",
        "customer_id",
        "product_id",
        "employee_id",
        F.col("ship_via").alias("shipper_id"),
        "category_id",
        "supplier_id",
        "quantity",
        "unit_price",
        "discount",
    )


def snowflake_join(starred: DataFrame, categories: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Resolves category and supplier through each star-joined line's product.

    Adds category_name and supplier_company; NULL or unknown ids drop the line.
    """
    cats = categories.select("category_id", "category_name")
    sups = suppliers.select("supplier_id", F.col("company_name").alias("supplier_company"))
    return starred.join(cats, "category_id", "inner").join(sups, "supplier_id", "inner").select(
        *starred.columns, "category_name", "supplier_company"
    )


def resolved_products(products: DataFrame, categories: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Products whose category and supplier both exist, with those two ids.

    Product-sized work done before the product meets the lines, so that the
    line-sized data is joined once for all three lookups.
    """
    p = product_attributes(products)
    p = dimension_filter(p, categories, "category_id")
    p = dimension_filter(p, suppliers, "supplier_id")
    return p
