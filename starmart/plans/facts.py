"""The four fact loads as raw selects, and the rows each would write.

Each fact joins its own tables, so their totals differ on dirty data; none is
derived from another. Measures are summed exactly at full width and rounded to cents
once, when the load narrows them to ``decimal(10,2)``.

Shuffle plan, per fact:

* supplier fact: lines join headers on ``order_id`` and products on ``product_id``,
  then one two-key aggregate with an exact distinct count (partial aggregates on
  both of its shuffles, so hot suppliers and products are pre-reduced per task).
* product fact: lines join headers, one aggregate, and a semi join keeps the groups of known
  products. Up to the join it is the same as the supplier fact, so a query that reads both
  shuffles the lines once.
* customer fact: lines are first reduced per order (one row per order with its sums
  and line count), then meet the headers that name a known customer. The reduction's
  hash partitioning on ``order_id`` is reused by the join, and each order arrives
  once, so counting orders needs no distinct aggregate.
* sales fact: customers, employees and shippers are resolved on the headers, and
  categories and suppliers on the products, before either meets the lines: two
  line-sized joins instead of eight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import specs
from ..functions.money import net_amount, tax_amount
from ..operators.conform import conform, reject_supplied_computed
from ..operators.joins import (
    LINE_COLUMNS,
    date_key_lookup,
    dimension_filter,
    resolved_headers,
    resolved_products,
)


def _dated_headers(headers: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Headers with a date inside the calendar, the date replaced by its key."""
    h = headers.select("order_id", "customer_id", "employee_id", "order_date", "ship_via")
    return date_key_lookup(h, dim_date, "order_date")


def _net(df: DataFrame) -> DataFrame:
    return df.withColumn("_net", net_amount("quantity", "unit_price", "discount"))


def fact_supplier_purchases_raw(
    details: DataFrame, headers: DataFrame, products: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Per day and product supplier: exact revenue and distinct products sold.

    Lines of known orders with a date and of known products; a NULL supplier is a
    group of its own. The supplier is taken from the product, never checked here:
    the load rejects suppliers missing from the supplier dimension.
    """
    h = _dated_headers(headers, dim_date).select("order_id", "date_id")
    p = products.select("product_id", "supplier_id")
    joined = _net(details.select(*LINE_COLUMNS).join(h, "order_id", "inner").join(p, "product_id", "inner"))
    return joined.groupBy("date_id", "supplier_id").agg(
        F.sum("_net").alias("total_purchase_amount"),
        F.count_distinct("product_id").alias("number_of_products"),
    )


def fact_product_sales_raw(
    details: DataFrame, headers: DataFrame, products: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Per day and product: quantity and exact revenue, for known orders and products.

    Products are looked up for the groups, which are fewer than the lines.
    """
    h = _dated_headers(headers, dim_date).select("order_id", "date_id")
    joined = _net(details.select(*LINE_COLUMNS).join(h, "order_id", "inner"))
    groups = joined.groupBy("date_id", "product_id").agg(
        F.sum("quantity").alias("quantity_sold"),
        F.sum("_net").alias("total_sales"),
    )
    return dimension_filter(groups, products, "product_id").select("date_id", "product_id", "quantity_sold", "total_sales")


def per_order(details: DataFrame) -> DataFrame:
    """Lines reduced to one row per order: exact net, quantity and line count."""
    lines = _net(details.select("order_id", "unit_price", "quantity", "discount"))
    return lines.groupBy("order_id").agg(
        F.sum("_net").alias("_net"),
        F.sum("quantity").alias("quantity"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def fact_customer_sales_raw(
    details: DataFrame, headers: DataFrame, customers: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Per day and customer: exact revenue, quantity and orders with a line.

    Customers match exactly (case and spaces count); products do not matter.
    """
    h = _dated_headers(headers, dim_date).select("order_id", "customer_id", "date_id")
    h = dimension_filter(h, customers, "customer_id")
    orders = per_order(details).join(h, "order_id", "inner")
    return orders.groupBy("date_id", "customer_id").agg(
        F.sum("_net").alias("total_amount"),
        F.sum("quantity").alias("total_quantity"),
        F.count(F.lit(1)).alias("number_of_transactions"),
    )


def sales_lines(
    details: DataFrame,
    headers: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    employees: DataFrame,
    shippers: DataFrame,
    categories: DataFrame,
    suppliers: DataFrame,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Order lines that resolve all of customer, product, employee, shipper,
    category and supplier, with the header's order date (NULL dates kept) and
    ``extra`` columns.

    Lines meet the products first: those add two numbers to a line, headers a text and more, so
    the second shuffle carries less.
    """
    h = resolved_headers(headers, customers, employees, shippers, extra)
    p = resolved_products(products, categories, suppliers)
    lines = details.select(*LINE_COLUMNS).join(p, "product_id", "inner")
    return lines.join(h, "order_id", "inner")


def _sales_columns() -> list:
    return [
        "date_id",
        "customer_id",
        "product_id",
        "employee_id",
        "category_id",
        F.col("ship_via").alias("shipper_id"),
        "supplier_id",
        F.col("quantity").alias("quantity_sold"),
        "unit_price",
        "discount",
    ]


def fact_sales_by_ship_date_raw(sources: dict[str, DataFrame], dim_date: DataFrame) -> DataFrame:
    """The sales fact's rows with the day key of the order's shipping, NULL while it is open.

    Shipping days are numbered like order days, also beyond the calendar's last day.
    """
    s = sources
    dims = [s[n] for n in ("customers", "products", "employees", "shippers", "categories", "suppliers")]
    lines = sales_lines(s["order_details"], s["order_headers"], *dims, extra=("shipped_date",))
    first_day = dim_date.agg(F.min("date")).scalar()
    ship_date_id = (F.datediff("shipped_date", first_day) + 1).alias("ship_date_id")
    return date_key_lookup(lines, dim_date, "order_date").select(*_sales_columns(), ship_date_id)


def fact_sales_raw(
    details: DataFrame,
    headers: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    employees: DataFrame,
    shippers: DataFrame,
    categories: DataFrame,
    suppliers: DataFrame,
    dim_date: DataFrame,
) -> DataFrame:
    """One row per order line that resolves all seven dimensions.

    Keys, quantity, the line's own price and the float discount are copied. The
    computed total and tax are not part of the raw select: the load derives them.
    """
    lines = sales_lines(details, headers, customers, products, employees, shippers, categories, suppliers)
    keyed = date_key_lookup(lines, dim_date, "order_date")
    return keyed.select(*_sales_columns())


def fact_raw(name: str, sources: dict[str, DataFrame], dim_date: DataFrame) -> DataFrame:
    """The raw select of any fact from the eight feeds and a calendar."""
    s = sources
    if name == "fact_supplier_purchases":
        return fact_supplier_purchases_raw(s["order_details"], s["order_headers"], s["products"], dim_date)
    if name == "fact_product_sales":
        return fact_product_sales_raw(s["order_details"], s["order_headers"], s["products"], dim_date)
    if name == "fact_customer_sales":
        return fact_customer_sales_raw(s["order_details"], s["order_headers"], s["customers"], dim_date)
    if name == "fact_sales":
        return fact_sales_raw(
            s["order_details"],
            s["order_headers"],
            s["customers"],
            s["products"],
            s["employees"],
            s["shippers"],
            s["categories"],
            s["suppliers"],
            dim_date,
        )
    raise KeyError(name)


def with_wide_generated(df: DataFrame, spec: specs.TableSpec) -> DataFrame:
    """Adds the computed money columns at full width (rounded later by conform)."""
    if not any(c.generated for c in spec.columns):
        return df
    reject_supplied_computed(df, spec)
    net = net_amount("quantity_sold", "unit_price", "discount")
    return df.withColumn("total_amount", net).withColumn("tax_amount", tax_amount(F.col("total_amount")))


def fact_rows(name: str, sources: dict[str, DataFrame], dim_date: DataFrame) -> DataFrame:
    """The rows a fact load writes, without the surrogate key (keys are numbered
    by the load)."""
    spec = specs.TABLES[name]
    raw = with_wide_generated(fact_raw(name, sources, dim_date), spec)
    out = conform(raw, spec)
    return out
