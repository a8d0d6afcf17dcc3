"""Daily business over orders and stock: backlog, purchasing, price cuts, load gaps, addresses.

Each report takes raw feeds as DataFrames. Order lines are reduced to one row per order,
product or month before anything wider is joined to them, and hot customers or products are
pre-aggregated by every task.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import date_bounds, date_spine
from ..functions.money import net_amount
from ..operators.joins import LINE_COLUMNS, dimension_filter, order_lines, resolved_headers, resolved_products

AMOUNT = "decimal(20,2)"
#: Days of sales that a purchase should cover beyond the reorder level.
COVER_DAYS = 28
ADDRESS = ("ship_address", "ship_city", "ship_region", "ship_postal_code", "ship_country")


def order_backlog(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Per calendar day: orders taken, shipped, open and overdue at its end, and their revenue.

    Every order gives a few dated changes of these figures. Changes are summed per day, and the
    running totals are taken over days, of which there are as many as the calendar has.
    """
    # greatest() skips NULLs, but an order without these dates is never shipped or due.
    orders = headers.where(F.col("order_date").isNotNull()).select(
        "order_id",
        "order_date",
        F.when(F.col("shipped_date").isNotNull(), F.greatest("order_date", "shipped_date")).alias("shipped"),
        F.when(F.col("required_date").isNotNull(), F.greatest("order_date", "required_date")).alias("due"),
    )
    amounts = details.groupBy("order_id").agg(F.sum(net_amount("quantity", "unit_price", "discount")).alias("net"))
    orders = orders.join(amounts, "order_id", "left")
    priced = F.col("net").isNotNull().cast("int")
    was_due = (F.col("due") < F.col("shipped")).cast("int")
    zero = F.lit(0)

    def change(date, taken, sent, overdue, priced, net):
        values = {"date": date, "taken": taken, "sent": sent, "overdue": overdue, "priced": priced, "net": net}
        return F.struct(*[v.alias(k) for k, v in values.items()])

    becomes_overdue = F.when(F.col("shipped").isNull() | (F.col("due") < F.col("shipped")), F.col("due"))
    no_net = F.lit(None).cast("decimal(38,14)")
    changes = orders.select(
        F.inline(
            F.array(
                change(F.col("order_date"), F.lit(1), zero, zero, priced, F.col("net")),
                change(F.col("shipped"), zero, F.lit(1), -F.coalesce(was_due, zero), -priced, -F.col("net")),
                change(becomes_overdue, zero, zero, F.lit(1), zero, no_net),
            )
        )
    )
    sums = ("taken", "sent", "overdue", "priced", "net")
    per_day = changes.where("date is not null").groupBy("date").agg(*[F.sum(c).alias(c) for c in sums])
    days = date_spine(date_bounds(headers)).join(per_day, "date", "left").na.fill(0, ["taken", "sent", "overdue"])
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    amount = F.round(F.sum("net").over(so_far), 2).cast(AMOUNT)
    return days.select(
        "date",
        F.col("taken").alias("new_orders"),
        F.col("sent").alias("shipped_orders"),
        F.sum(F.col("taken") - F.col("sent")).over(so_far).alias("open_orders"),
        F.sum("overdue").over(so_far).alias("overdue_orders"),
        F.when(F.sum("priced").over(so_far) > 0, amount).alias("open_amount"),
    )


def replenishment_plan(
    products: DataFrame, suppliers: DataFrame, details: DataFrame, headers: DataFrame, days: int = COVER_DAYS
) -> DataFrame:
    """Products at or below their reorder level, with their supplier and how many to order.

    The order brings a product back to its reorder level after as many further ``days`` of
    sales like the last ones.
    """
    level = F.coalesce("reorder_level", F.lit(0))
    stock = F.coalesce("units_in_stock", F.lit(0)).cast("long") + F.coalesce("units_on_order", F.lit(0))
    short = products.where(~F.col("discontinued")).select(
        "product_id", "product_name", "supplier_id", stock.alias("available"), level.alias("reorder_level")
    )
    short = short.where("available <= reorder_level")
    last = date_bounds(headers).select("hi").scalar()
    recent = headers.where((F.col("order_date") <= last) & (F.col("order_date") > F.date_sub(last, days)))
    sold = details.select("order_id", "product_id", "quantity").join(recent.select("order_id"), "order_id")
    sold = sold.groupBy("product_id").agg(F.sum("quantity").alias("sold"))
    names = suppliers.select("supplier_id", F.col("company_name").alias("supplier_name"))
    sold_days = F.coalesce("sold", F.lit(0))
    return (
        short.join(sold, "product_id", "left")
        .join(names, "supplier_id", "left")
        .select(
            F.col("product_id").cast("int"),
            "product_name",
            F.col("supplier_id").cast("int"),
            "supplier_name",
            "available",
            "reorder_level",
            sold_days.alias(f"sold_{days}_days"),
            F.greatest(F.col("reorder_level") - F.col("available") + sold_days, F.lit(0)).alias("order_quantity"),
        )
    )


def revenue_leakage(sources: dict[str, DataFrame]) -> DataFrame:
    """Per month and employee, what lies between list price and revenue of the sales fact's lines.

    Lines without a quantity, price, discount or list price are counted apart and add nothing.
    The discount is what is left between the line prices and the rounded revenue, so the
    amounts add up to the cent.
    """
    s = sources
    heads = resolved_headers(s["order_headers"], s["customers"], s["employees"], s["shippers"])
    known = resolved_products(s["products"], s["categories"], s["suppliers"]).select("product_id")
    prices = s["products"].select("product_id", F.col("unit_price").alias("list_price"))
    prices = dimension_filter(prices, known, "product_id")
    lines = order_lines(s["order_details"], heads.where(F.col("order_date").isNotNull())).join(prices, "product_id")
    net = net_amount("quantity", "unit_price", "discount")
    priced = net.isNotNull() & F.col("list_price").isNotNull()
    sums = lines.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month"), F.col("employee_id").cast("int")
    ).agg(
        F.count("*").alias("n_lines"),
        F.count_if(~priced).alias("n_unpriced"),
        F.sum(F.when(priced, F.col("quantity") * F.col("list_price"))).cast(AMOUNT).alias("list_amount"),
        F.sum(F.when(priced, F.col("quantity") * F.col("unit_price"))).cast(AMOUNT).alias("line_amount"),
        F.round(F.sum(F.when(priced, net)), 2).cast(AMOUNT).alias("net_amount"),
    )
    return sums.select(
        "year",
        "month",
        "employee_id",
        "n_lines",
        "n_unpriced",
        "list_amount",
        (F.col("list_amount") - F.col("line_amount")).cast(AMOUNT).alias("price_cut"),
        (F.col("line_amount") - F.col("net_amount")).cast(AMOUNT).alias("discount_amount"),
        "net_amount",
    )


def load_reconciliation(
    headers: DataFrame, details: DataFrame, header_loads: DataFrame, line_loads: DataFrame, since: datetime.date
) -> DataFrame:
    """Orders from ``since`` on whose header or lines differ between the source and the load logs.

    Equal lines are counted on both sides, which needs no pairing of repeats. Both sides are
    shuffled once, by order, and all further steps keep that partitioning.
    """
    orders = headers.groupBy("order_id").agg(F.max("order_date").alias("order_date"))
    orders = orders.where(F.col("order_date") >= F.lit(since))
    source = details.select(*LINE_COLUMNS, F.lit(1).alias("source"), F.lit(0).alias("loaded"))
    loaded = line_loads.select(*LINE_COLUMNS, F.lit(0).alias("source"), F.lit(1).alias("loaded"))
    lines = dimension_filter(source.union(loaded), orders, "order_id")
    equal = lines.groupBy(*LINE_COLUMNS).agg(F.sum("source").alias("source"), F.sum("loaded").alias("loaded"))
    missing = F.greatest(F.col("source") - F.col("loaded"), F.lit(0))
    surplus = F.greatest(F.col("loaded") - F.col("source"), F.lit(0))
    # Narrower factors keep all fourteen decimal places of the product.
    net = net_amount("quantity", "unit_price", "discount").cast("decimal(28,14)") * missing.cast("decimal(9,0)")
    per_order = equal.groupBy("order_id").agg(
        F.sum("source").alias("source_lines"),
        F.sum("loaded").alias("loaded_lines"),
        F.sum(missing).alias("missing_lines"),
        F.sum(surplus).alias("surplus_lines"),
        F.round(F.sum(F.when(missing > 0, net)), 2).cast(AMOUNT).alias("missing_amount"),
    )
    logged = header_loads.select("order_id").distinct().withColumn("header_loaded", F.lit(True))
    counts = ["source_lines", "loaded_lines", "missing_lines", "surplus_lines"]
    compared = orders.join(logged, "order_id", "left").join(per_order, "order_id", "left")
    compared = compared.na.fill(0, counts).na.fill(False, ["header_loaded"])
    differs = ~F.col("header_loaded") | (F.col("missing_lines") > 0) | (F.col("surplus_lines") > 0)
    return compared.where(differs).select("order_id", "order_date", "header_loaded", *counts, "missing_amount")


def customer_address_history(headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Versions of each customer's delivery address, with the days from and to which they held.

    A day's address is that of its order with the highest id. Orders are reduced to one row per
    customer and day first, so even a customer with a large share of all orders has no more
    rows to put in order than the calendar has days.
    """
    orders = dimension_filter(headers.where(F.col("order_date").isNotNull()), customers, "customer_id")
    last = F.max(F.struct("order_id", F.struct(*ADDRESS).alias("address"))).getField("address")
    days = orders.groupBy("customer_id", "order_date").agg(last.alias("address"), F.count("*").alias("n"))
    by_day = Window.partitionBy("customer_id").orderBy("order_date")
    moved = ~F.col("address").eqNullSafe(F.lag("address").over(by_day))
    versions = (
        days.withColumn("moved", moved.cast("int"))
        .withColumn("version", F.sum("moved").over(by_day).cast("int"))
        .groupBy("customer_id", "version")
        .agg(
            F.first("address").alias("address"), F.min("order_date").alias("valid_from"), F.sum("n").alias("n_orders")
        )
    )
    following = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("version"))
    return versions.select(
        "customer_id", "version", "address.*", "valid_from", F.date_sub(following, 1).alias("valid_to"), "n_orders"
    )
