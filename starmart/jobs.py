"""Runnable jobs: each takes a SparkSession and the folder of raw feeds.

Every function here reads the eight order-entry feeds from ``source_dir`` (one
Parquet file or folder per table) and returns a DataFrame. Jobs that load tables
write them into a fresh database under the session's shared checkpoint folder and
return what they wrote, read back; the other jobs are lazy plans that write nothing.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import specs
from .functions import dates, money
from .operators import conform as conform_ops
from .operators import joins
from .operators.keys import surrogate_key as number_rows
from .operators.quality import LoadRejected, union_all
from .plans import analyses, checks, daily_refresh, forecasts, operations, reports
from .plans.dimensions import dim_calendar_raw, dim_customer_raw, dim_product_raw, dimension_rows
from .plans.facts import fact_raw, fact_rows, fact_sales_by_ship_date_raw, per_order, with_wide_generated
from .plans.warehouse import (
    CUSTOMER_MART,
    PRODUCT_MART,
    SALES_MART,
    SUPPLIER_MART,
    Warehouse,
    load_mart,
)
from .plans.warehouse import rebuild_marts as rebuild
from .sources.tables import read_load_logs, read_source, read_sources

# Distinct-count sketches have two to this power registers, for a relative error below 1%.
SKETCH_SIZE = 14
# Order-date boundary between the two batches of the batch-append job.
APPEND_SPLIT_DATE = datetime.date(2025, 1, 1)
# Loads from this time on are applied to the stored daily facts by the refresh job.
REFRESH_FROM = datetime.datetime(2026, 7, 1)
# Orders from this day on must be in the load logs.
LOGGED_FROM = datetime.date(2025, 1, 1)


def _src(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return read_sources(spark, source_dir)


def _lines(s: dict[str, DataFrame]) -> DataFrame:
    return joins.order_lines(s["order_details"], s["order_headers"])


def _calendar(s: dict[str, DataFrame]) -> DataFrame:
    return dimension_rows("dim_date", s)


# --- calendar -------------------------------------------------------------------------


def date_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last order date over all order headers (one row)."""
    return dates.date_bounds(read_source(spark, source_dir, "order_headers"), "order_date")


def date_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every day from the first to the last order date, both included."""
    return dates.date_spine(date_bounds(spark, source_dir))


def date_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day, month, calendar year, quarter and ISO week of every day of the spine."""
    return dates.date_parts(date_spine(spark, source_dir), "date")


# --- money ----------------------------------------------------------------------------


def real_to_decimal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct float discount with its six-significant-digit decimal value."""
    d = read_source(spark, source_dir, "order_details")
    counted = d.where(F.col("discount").isNotNull()).groupBy("discount").agg(F.count(F.lit(1)).alias("n_lines"))
    return counted.select("discount", money.real_to_decimal("discount").alias("discount_decimal"), "n_lines")


def _line_net(spark: SparkSession, source_dir: str) -> DataFrame:
    d = read_source(spark, source_dir, "order_details")
    return d.select(
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "discount",
        money.net_amount("quantity", "unit_price", "discount").alias("net"),
    )


def net_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact, unrounded net amount of every order line."""
    return _line_net(spark, source_dir)


def tax_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """10% tax of every order line from its unrounded net, exact and in cents."""
    n = _line_net(spark, source_dir)
    tax = money.tax_amount(F.col("net"))
    return n.select("order_id", "product_id", "net", tax.alias("tax"), money.to_money(tax, "tax_cents").alias("tax_cents"))


def to_money(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every line's exact net rounded to cents, failing on amounts beyond decimal(10,2)."""
    n = _line_net(spark, source_dir)
    return n.select("order_id", "product_id", "net", money.to_money(F.col("net")).alias("amount"))


def generated_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact's computed total and tax for every order line."""
    d = read_source(spark, source_dir, "order_details")
    rows = d.select(F.col("quantity").alias("quantity_sold"), "unit_price", "discount")
    return conform_ops.generated_columns(rows, specs.FACT_SALES)


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order with lines: line count, quantity, and net and tax rounded once."""
    s = _src(spark, source_dir)
    per = per_order(s["order_details"])
    h = s["order_headers"].select("order_id", "order_date", "customer_id")
    joined = per.join(h, "order_id", "inner")
    return joined.select(
        "order_id",
        "order_date",
        "customer_id",
        "n_lines",
        F.col("quantity").cast("bigint").alias("quantity"),
        F.round(F.col("_net"), 2).cast("decimal(20,2)").alias("net_amount"),
        F.round(money.tax_amount(F.col("_net")), 2).cast("decimal(20,2)").alias("tax_amount"),
    )


# --- keys and declarations ------------------------------------------------------------


def surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense keys 1..n over the order headers in order-id order."""
    h = read_source(spark, source_dir, "order_headers").select("order_id")
    keyed = number_rows(h, "row_key", ["order_id"])
    return keyed.select(F.col("row_key").cast("int"), "order_id")


def conform(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customers projected onto the customer dimension's declaration."""
    c = read_source(spark, source_dir, "customers")
    return conform_ops.conform(dim_customer_raw(c), specs.DIM_CUSTOMER)


# --- joins ----------------------------------------------------------------------------


def order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with their header's customer, employee, date and shipper."""
    return _lines(_src(spark, source_dir))


def date_key_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with the calendar's date key in place of the order date."""
    s = _src(spark, source_dir)
    keyed = joins.date_key_lookup(_lines(s), _calendar(s), "order_date")
    return keyed.select(
        "order_id", "product_id", "unit_price", "quantity", "discount", "customer_id", "employee_id", "date_id", "ship_via"
    )


def line_supplier_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines of known products with the product's supplier."""
    s = _src(spark, source_dir)
    out = joins.line_supplier_lookup(_lines(s), s["products"])
    return out.select("order_id", "product_id", "order_date", "quantity", "unit_price", "discount", "supplier_id")


def dimension_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines of known products, and separately of known customers."""
    s = _src(spark, source_dir)
    cols = ["order_id", "product_id", "customer_id", "order_date", "quantity", "unit_price", "discount"]
    by_product = joins.dimension_filter(_lines(s), s["products"], "product_id").select(
        F.lit("product").alias("filter_name"), *cols
    )
    headers = joins.dimension_filter(s["order_headers"], s["customers"], "customer_id")
    by_customer = joins.order_lines(s["order_details"], headers).select(F.lit("customer").alias("filter_name"), *cols)
    return by_product.unionByName(by_customer)


def _star(s: dict[str, DataFrame]) -> DataFrame:
    return joins.star_join(
        s["order_details"], s["order_headers"], s["customers"], s["products"], s["employees"], s["shippers"]
    )


def star_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines whose customer, product, employee and shipper all resolve."""
    return _star(_src(spark, source_dir))


def snowflake_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Star-joined lines whose product's category and supplier resolve too."""
    s = _src(spark, source_dir)
    return joins.snowflake_join(_star(s), s["categories"], s["suppliers"])


# --- aggregates -----------------------------------------------------------------------


def grouped_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order date and product: quantity, exact net sum and line count."""
    s = _src(spark, source_dir)
    lines = _lines(s).where(F.col("order_date").isNotNull())
    lines = joins.dimension_filter(lines, s["products"], "product_id")
    net = money.net_amount("quantity", "unit_price", "discount")
    return lines.groupBy("order_date", "product_id").agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum(net).cast("decimal(38,12)").alias("net_sum"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def grouped_count_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order date and product supplier: exact distinct products and lines.

    Suppliers are looked up for the products of each day. So the lines of a best seller, which
    may be a large part of all lines, never meet in one task.
    """
    s = _src(spark, source_dir)
    lines = _lines(s).where(F.col("order_date").isNotNull())
    sold = lines.groupBy("order_date", "product_id").agg(F.count(F.lit(1)).alias("n_lines"))
    return joins.line_supplier_lookup(sold, s["products"]).groupBy("order_date", "supplier_id").agg(
        F.count_distinct("product_id").alias("n_products"),
        F.sum("n_lines").alias("n_lines"),
    )


def _sketched(column: str) -> Column:
    """Estimated number of distinct values; a sketch of few values holds just those."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_SIZE))


def approx_supplier_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and supplier: a sketch estimate of distinct products, exact lines.

    The sketch is merged from per-task partial sketches, so a day with billions of
    lines of one supplier never shuffles its products for an exact distinct count.
    """
    s = _src(spark, source_dir)
    cal = _calendar(s)
    h = joins.date_key_lookup(s["order_headers"].select("order_id", "order_date"), cal, "order_date")
    p = s["products"].select("product_id", "supplier_id")
    lines = s["order_details"].select("order_id", "product_id").join(h, "order_id").join(p, "product_id")
    return lines.groupBy("date_id", "supplier_id").agg(
        _sketched("product_id").alias("approx_products"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def approx_customer_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and customer: exact revenue and a sketch estimate of distinct orders."""
    s = _src(spark, source_dir)
    cal = _calendar(s)
    h = s["order_headers"].select("order_id", "customer_id", "order_date")
    h = joins.dimension_filter(joins.date_key_lookup(h, cal, "order_date"), s["customers"], "customer_id")
    lines = s["order_details"].select("order_id", "unit_price", "quantity", "discount").join(h, "order_id")
    net = money.net_amount("quantity", "unit_price", "discount")
    return lines.groupBy("date_id", "customer_id").agg(
        money.to_money(F.sum(net), "total_amount").alias("total_amount"),
        _sketched("order_id").alias("approx_transactions"),
    )


def duplicate_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines that occur more than once with identical values, with copies."""
    return checks.duplicate_lines(read_source(spark, source_dir, "order_details"))


# --- checks ---------------------------------------------------------------------------


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL or repeated primary keys in the rows of the eleven loads."""
    return checks.primary_key_report(_src(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-NULL references in the raw feeds without a parent row."""
    return checks.source_foreign_keys(_src(spark, source_dir))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs in the NOT NULL columns of the dimension loads."""
    return checks.not_null_report(_src(spark, source_dir))


def check_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Over-long text of the dimension loads, cut or rejecting."""
    return checks.length_report(_src(spark, source_dir))


def check_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integer and money values that do not fit their declared types."""
    return checks.range_report(_src(spark, source_dir))


def data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All load checks of the eleven tables in one report."""
    return checks.quality_report(_src(spark, source_dir))


def validate_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of the raw feeds: NULLs, orphans, repeats, dirty codes, orders without lines."""
    return checks.validate_sources(_src(spark, source_dir))


def line_fact_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines reaching each fact, and why the others drop."""
    return checks.line_fact_coverage(_src(spark, source_dir))


# --- snapshots and loads --------------------------------------------------------------


def _stage(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    wh = Warehouse.fresh(spark, "staging")
    return wh.stage(feed, read_source(spark, source_dir, feed))


def stage_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot of the raw categories as staging_categories."""
    return _stage(spark, source_dir, "categories")


def stage_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot of the raw customers as staging_customers."""
    return _stage(spark, source_dir, "customers")


def stage_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot of the raw employees as staging_employees."""
    return _stage(spark, source_dir, "employees")


def stage_order_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot of the raw order lines as staging_order_details."""
    return _stage(spark, source_dir, "order_details")


def stage_order_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot of the raw order headers as staging_order_headers."""
    return _stage(spark, source_dir, "order_headers")


def stage_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot of the raw products as staging_products."""
    return _stage(spark, source_dir, "products")


def stage_shippers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot of the raw shippers as staging_shippers."""
    return _stage(spark, source_dir, "shippers")


def stage_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot of the raw suppliers as staging_suppliers."""
    return _stage(spark, source_dir, "suppliers")


def _load(spark: SparkSession, source_dir: str, name: str, prerequisites: tuple[str, ...] = ()) -> DataFrame:
    s = _src(spark, source_dir)
    wh = Warehouse.fresh(spark)
    wh.load_all(prerequisites, s)
    return wh.load(name, s)


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the calendar dimension."""
    return _load(spark, source_dir, "dim_date")


def dim_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the category dimension."""
    return _load(spark, source_dir, "dim_category")


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the product dimension."""
    return _load(spark, source_dir, "dim_product")


def dim_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the supplier dimension."""
    return _load(spark, source_dir, "dim_supplier")


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the customer dimension."""
    return _load(spark, source_dir, "dim_customer")


def dim_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the employee dimension."""
    return _load(spark, source_dir, "dim_employee")


def dim_shipper(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the shipper dimension."""
    return _load(spark, source_dir, "dim_shipper")


def fact_supplier_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the daily supplier fact on the calendar and supplier dimensions."""
    return _load(spark, source_dir, "fact_supplier_purchases", ("dim_date", "dim_supplier"))


def fact_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the daily product fact on the calendar and product dimensions."""
    return _load(spark, source_dir, "fact_product_sales", ("dim_date", "dim_product"))


def fact_customer_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the daily customer fact on the calendar and customer dimensions."""
    return _load(spark, source_dir, "fact_customer_sales", ("dim_date", "dim_customer"))


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the line-level sales fact on all seven dimensions."""
    dims = tuple(s.name for s in specs.DIMENSIONS)
    return _load(spark, source_dir, "fact_sales", dims)


def insert_select(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the product dimension through a checked, all-or-nothing append."""
    products = read_source(spark, source_dir, "products")
    wh = Warehouse.fresh(spark)
    wh.create_tables([specs.DIM_PRODUCT])
    return wh.insert_select(dim_product_raw(products), specs.DIM_PRODUCT)


def _mart(spark: SparkSession, source_dir: str, mart) -> DataFrame:
    prerequisites, tables = mart
    return load_mart(Warehouse.fresh(spark), _src(spark, source_dir), prerequisites, tables)


def supplier_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the supplier dimension and daily supplier fact; row counts as stored."""
    return _mart(spark, source_dir, SUPPLIER_MART)


def product_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the daily product fact; row count as stored."""
    return _mart(spark, source_dir, PRODUCT_MART)


def customer_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the customer dimension and daily customer fact; row counts as stored."""
    return _mart(spark, source_dir, CUSTOMER_MART)


def sales_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the employee and shipper dimensions and the sales fact; row counts."""
    return _mart(spark, source_dir, SALES_MART)


def rebuild_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh: snapshot, declare and load all eleven tables; one row per table."""
    return rebuild(Warehouse.fresh(spark), _src(spark, source_dir))


def append_fact_sales_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the sales fact in two batches split by order date, keys continuing.

    The second batch is then offered again and refused, leaving the table as it was.
    """
    s = _src(spark, source_dir)
    wh = Warehouse.fresh(spark)
    wh.load_all([dim.name for dim in specs.DIMENSIONS], s)
    cal = wh.read("dim_date")
    headers = s["order_headers"]
    early = headers.where(F.col("order_date") < F.lit(APPEND_SPLIT_DATE))
    late = headers.where(F.col("order_date") >= F.lit(APPEND_SPLIT_DATE))
    first = fact_raw("fact_sales", {**s, "order_headers": early}, cal)
    second = fact_raw("fact_sales", {**s, "order_headers": late}, cal)
    wh.insert_select(first, specs.FACT_SALES, batch="before-split")
    wh.insert_select(second, specs.FACT_SALES, batch="from-split")
    try:
        wh.insert_select(second, specs.FACT_SALES, batch="from-split")
    except LoadRejected:
        pass
    else:
        raise RuntimeError("a batch that was already loaded was accepted again")
    return wh.read("fact_sales")


# --- reports on the marts -------------------------------------------------------------


class _Marts:
    """The eleven mart tables as lazy plans over the feeds (nothing is written)."""

    def __init__(self, s: dict[str, DataFrame]):
        self.s = s
        self.dim_date = _calendar(s)

    def dim(self, name: str) -> DataFrame:
        return dimension_rows(name, self.s)

    def fact(self, name: str) -> DataFrame:
        spec = specs.TABLES[name]
        return conform_ops.conform(with_wide_generated(fact_raw(name, self.s, self.dim_date), spec), spec)


def monthly_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue, tax, quantity and lines per category, from the sales fact."""
    m = _Marts(_src(spark, source_dir))
    return reports.monthly_category_sales(m.fact("fact_sales"), m.dim_date, m.dim("dim_category"))


def supplier_country_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly supplier revenue per supplier country, from the supplier fact."""
    m = _Marts(_src(spark, source_dir))
    return reports.supplier_country_sales(m.fact("fact_supplier_purchases"), m.dim("dim_supplier"), m.dim_date)


def quarterly_employee_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarterly revenue, volume and customers per employee, from the sales fact."""
    m = _Marts(_src(spark, source_dir))
    return reports.quarterly_employee_sales(m.fact("fact_sales"), m.dim("dim_employee"), m.dim_date)


def shipper_weekly_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, quantity and revenue per shipper and calendar week."""
    m = _Marts(_src(spark, source_dir))
    return reports.shipper_weekly_volume(m.fact("fact_sales"), m.dim("dim_shipper"), m.dim_date)


def top_products_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best-selling products of each month, from the product fact."""
    m = _Marts(_src(spark, source_dir))
    return reports.top_products_by_month(m.fact("fact_product_sales"), m.dim_date, m.dim("dim_product"))


def customer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime revenue, quantity, orders and active period per customer."""
    m = _Marts(_src(spark, source_dir))
    return reports.customer_summary(m.fact("fact_customer_sales"), m.dim_date, m.dim("dim_customer"))


def fact_amount_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, the revenue of the four facts side by side with the exact total."""
    s = _src(spark, source_dir)
    m = _Marts(s)
    return reports.fact_amount_reconciliation(
        m.dim_date,
        m.fact("fact_supplier_purchases"),
        fact_raw("fact_product_sales", s, m.dim_date),
        m.fact("fact_customer_sales"),
        m.fact("fact_sales"),
    )


# --- analyses of orders and sales -------------------------------------------------------


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by year, category and customer country with all subtotals."""
    m = _Marts(_src(spark, source_dir))
    return analyses.sales_cube(m.fact("fact_sales"), m.dim_date, m.dim("dim_customer"))


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention and revenue of customers by the month of their first purchase."""
    m = _Marts(_src(spark, source_dir))
    return analyses.customer_cohorts(m.fact("fact_customer_sales"), m.dim_date)


def employee_territory_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each employee's own sales and those of everyone who reports to them."""
    m = _Marts(_src(spark, source_dir))
    return analyses.employee_territory_sales(m.fact("fact_sales"), m.s["employees"])


def shipper_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly delivery record of each shipper, with the revenue not yet shipped."""
    s = _src(spark, source_dir)
    return analyses.shipper_delivery_performance(s["order_headers"], s["order_details"], s["shippers"])


def product_companions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five products most often bought together with each product."""
    s = _src(spark, source_dir)
    return analyses.product_companions(s["order_details"], s["order_headers"], s["products"])


def late_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per load day, order lines that came after their header, and the order dates they change."""
    logs = read_load_logs(spark, source_dir)
    headers = read_source(spark, source_dir, "order_headers")
    return analyses.late_line_report(logs["line_loads"], logs["header_loads"], headers)


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose header or lines were never loaded, or loaded but not in the source."""
    s = _src(spark, source_dir) | read_load_logs(spark, source_dir)
    return operations.load_reconciliation(
        s["order_headers"], s["order_details"], s["header_loads"], s["line_loads"], LOGGED_FROM
    )


def order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders taken, shipped, open and overdue at the end of every day, with their revenue."""
    s = _src(spark, source_dir)
    return operations.order_backlog(s["order_headers"], s["order_details"])


def replenishment_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products that run short, with their supplier and how many to order."""
    s = _src(spark, source_dir)
    return operations.replenishment_plan(s["products"], s["suppliers"], s["order_details"], s["order_headers"])


def product_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly sales of each product, forecast for the next twelve weeks and tested on the last twelve."""
    s = _src(spark, source_dir)
    return forecasts.product_demand(s["order_details"], s["order_headers"], s["products"])


def customer_reorder_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each customer is to order again within 91 days."""
    s = _src(spark, source_dir)
    return forecasts.customer_reorder_risk(s["order_headers"], s["customers"])


def revenue_leakage(spark: SparkSession, source_dir: str) -> DataFrame:
    """What price cuts and discounts cost per month and employee."""
    return operations.revenue_leakage(_src(spark, source_dir))


def customer_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery addresses of each customer, with the days from and to which they held."""
    s = _src(spark, source_dir)
    return operations.customer_address_history(s["order_headers"], s["customers"])


def rejected_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the lines that the sales fact drops to a quarantine table, with the reasons."""
    wh = Warehouse.fresh(spark, "quarantine")
    rejected = analyses.rejected_sales_lines(_src(spark, source_dir))
    rejected.write.format("parquet").saveAsTable(wh.qualified("rejected_sales_lines"))
    return wh.read("rejected_sales_lines")


def fact_sales_by_ship_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the sales fact keyed by order and shipping day, on a calendar that covers both."""
    s = _src(spark, source_dir)
    wh = Warehouse.fresh(spark)
    wh.load_all([dim.name for dim in specs.DIMENSIONS if dim != specs.DIM_DATE], s)
    wh.insert_select(dim_calendar_raw(s["order_headers"]), specs.DIM_CALENDAR)
    return wh.insert_select(fact_sales_by_ship_date_raw(s, _calendar(s)), specs.FACT_SALES_BY_SHIP_DATE)


def refresh_daily_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the daily facts as of a time, apply all later loads, and report what changed."""
    s = _src(spark, source_dir) | read_load_logs(spark, source_dir)
    calendar = _calendar(s)
    wh = Warehouse.fresh(spark, "daily")
    earlier = daily_refresh.loaded_sources(s, REFRESH_FROM)
    days = daily_refresh.changed_days(s, REFRESH_FROM, calendar)
    reports_by_fact = []
    for name in daily_refresh.DAILY_FACTS:
        before = wh.write_version(name, 1, fact_rows(name, earlier, calendar))
        after = wh.write_version(name, 2, daily_refresh.refreshed(name, before, s, days, calendar))
        reports_by_fact.append(daily_refresh.changes(name, before, after))
    return union_all(reports_by_fact)
