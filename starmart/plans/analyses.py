"""Analyses of orders and sales: rejected and late lines, teams, deliveries, cohorts, baskets.

Each takes raw feeds or mart tables as DataFrames. Lines are reduced to the grain of the
result, or to their order, before they meet anything wider.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import net_amount
from ..operators.joins import LINE_COLUMNS, dimension_filter, mark_known
from ..session import planned_partitions, shared_dir

AMOUNT = "decimal(20,2)"
LOWER = "abcdefghijklmnopqrstuvwxyz"


def _problem(missing: Column, reason: str, value: Column) -> Column:
    """The reason and failing value where ``missing`` holds, else NULL."""
    return F.when(missing, F.struct(F.lit(reason).alias("reason"), value.cast("string").alias("bad_value")))


def rejected_sales_lines(sources: dict[str, DataFrame]) -> DataFrame:
    """Every order line that the sales fact drops, with the first reason and the failing value.

    An unknown customer code that matches a customer once spaces around it are removed and
    its letters are upper-cased comes with that customer as ``likely_customer_id``. Headers
    and products are judged on their own, so a line meets one row of each.
    """
    s = sources
    h = s["order_headers"].select("order_id", "customer_id", "employee_id", "ship_via", "order_date")
    h = mark_known(h, "customer_id", s["customers"], "customer_id", "_customer")
    h = mark_known(h, "employee_id", s["employees"], "employee_id", "_employee")
    h = mark_known(h, "ship_via", s["shippers"], "shipper_id", "_shipper")
    code = F.translate(F.trim("customer_id"), LOWER, LOWER.upper())
    h = h.withColumn("_code", F.when(F.col("_customer").isNull(), code))
    codes = s["customers"].select(F.col("customer_id").alias("_code"), F.col("customer_id").alias("_likely"))
    h = h.join(codes, "_code", "left").select(
        "order_id",
        F.lit(True).alias("_order"),
        F.col("order_date").isNull().alias("_undated"),
        F.coalesce(
            _problem(F.col("_customer").isNull(), "no_customer", F.col("customer_id")),
            _problem(F.col("_employee").isNull(), "no_employee", F.col("employee_id")),
            _problem(F.col("_shipper").isNull(), "no_shipper", F.col("ship_via")),
        ).alias("_header"),
        "_likely",
    )
    p = s["products"].select("product_id", "category_id", "supplier_id")
    p = mark_known(p, "category_id", s["categories"], "category_id", "_category")
    p = mark_known(p, "supplier_id", s["suppliers"], "supplier_id", "_supplier")
    p = p.select(
        "product_id",
        F.lit(True).alias("_product"),
        F.coalesce(
            _problem(F.col("_category").isNull(), "no_category", F.col("category_id")),
            _problem(F.col("_supplier").isNull(), "no_supplier", F.col("supplier_id")),
        ).alias("_source"),
    )
    lines = s["order_details"].select(*LINE_COLUMNS).join(h, "order_id", "left").join(p, "product_id", "left")
    problem = F.coalesce(
        _problem(F.col("_order").isNull(), "no_order", F.col("order_id")),
        _problem(F.col("_undated"), "no_date", F.lit(None)),
        _problem(F.col("_product").isNull(), "no_product", F.col("product_id")),
        F.col("_header"),
        F.col("_source"),
    )
    rejected = lines.withColumn("_problem", problem).where(F.col("_problem").isNotNull())
    likely = F.when(F.col("_problem.reason") == "no_customer", F.col("_likely"))
    return rejected.select(*LINE_COLUMNS, "_problem.reason", "_problem.bad_value", likely.alias("likely_customer_id"))


def late_line_report(line_loads: DataFrame, header_loads: DataFrame, headers: DataFrame) -> DataFrame:
    """Per load day, the lines that came after their order's header, and the order dates they change.

    Late lines are reduced to one row per day and order, which makes orders countable without
    a distinct count and the join with the headers small.
    """
    first = header_loads.groupBy("order_id").agg(F.min("loaded_at").alias("header_at"))
    late = line_loads.join(first, "order_id").where(F.col("loaded_at") > F.col("header_at"))
    per_order = late.groupBy(F.to_date("loaded_at").alias("load_date"), "order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").alias("quantity"),
        F.sum(net_amount("quantity", "unit_price", "discount")).alias("net"),
        F.max(F.timestamp_diff("HOUR", "header_at", "loaded_at")).alias("hours"),
    )
    return (
        per_order.join(headers.select("order_id", "order_date"), "order_id", "left")
        .groupBy("load_date")
        .agg(
            F.sum("n_lines").alias("late_lines"),
            F.count(F.lit(1)).alias("n_orders"),
            F.sum("quantity").alias("quantity"),
            F.round(F.sum("net"), 2).cast(AMOUNT).alias("net_amount"),
            F.count_distinct("order_date").alias("n_order_dates"),
            F.min("order_date").alias("first_order_date"),
            F.max("hours").alias("max_delay_hours"),
        )
    )


def teams(employees: DataFrame) -> DataFrame:
    """Pairs ``(lead_id, employee_id)``: everyone in each employee's team, the lead included.

    Each round joins the known chains with themselves, so their length doubles and a
    hierarchy of depth ``d`` takes about ``log2(d)`` rounds. Circles end because pairs are
    distinct. The pairs of every round are checkpointed, which keeps the plan short.
    """
    shared_dir(employees.sparkSession)
    ids = employees.select("employee_id")
    above = employees.select(F.col("reports_to").alias("lead_id"), "employee_id")
    above = dimension_filter(above, ids, "lead_id", "employee_id")
    pairs = above.union(ids.select(F.col("employee_id").alias("lead_id"), "employee_id")).distinct().checkpoint()
    known, found = 0, pairs.count()
    while found > known:
        upper = pairs.select("lead_id", F.col("employee_id").alias("_via"))
        lower = pairs.select(F.col("lead_id").alias("_via"), "employee_id")
        pairs = upper.join(lower, "_via").select("lead_id", "employee_id").distinct().checkpoint()
        known, found = found, pairs.count()
    return pairs


def employee_territory_sales(fact_sales: DataFrame, employees: DataFrame) -> DataFrame:
    """Each employee's own sales and those of their whole team."""
    own = fact_sales.groupBy("employee_id").agg(
        F.sum("total_amount").alias("amount"),
        F.sum("quantity_sold").alias("quantity"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    is_own = F.col("lead_id") == F.col("employee_id")
    team = (
        teams(employees)
        .join(own, "employee_id", "left")
        .groupBy("lead_id")
        .agg(
            F.count(F.lit(1)).alias("team_size"),
            F.sum(F.when(is_own, F.col("amount"))).cast(AMOUNT).alias("own_amount"),
            F.sum("amount").cast(AMOUNT).alias("team_amount"),
            F.sum("quantity").alias("team_quantity"),
            F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("team_lines"),
        )
        .withColumnRenamed("lead_id", "employee_id")
    )
    return employees.select("employee_id", "last_name", "first_name", "reports_to").join(team, "employee_id").select(
        F.col("employee_id").cast("int"),
        "last_name",
        "first_name",
        "reports_to",
        "team_size",
        "own_amount",
        "team_amount",
        "team_quantity",
        "team_lines",
    )


def shipper_delivery_performance(headers: DataFrame, details: DataFrame, shippers: DataFrame) -> DataFrame:
    """Per order month and shipper: orders shipped, late and open, days to ship, freight, open revenue.

    Only lines of orders not yet shipped are read into the revenue. The exact median keeps a
    count per number of days, not the orders.
    """
    keys = ["year", "month", "shipper_id"]
    h = headers.where(F.col("order_date").isNotNull()).select(
        "order_id",
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
        F.col("ship_via").alias("shipper_id"),
        "order_date",
        "required_date",
        "shipped_date",
        "freight",
    )
    h = dimension_filter(h, shippers, "shipper_id")
    days = F.datediff("shipped_date", "order_date")
    orders = h.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count("shipped_date").alias("n_shipped"),
        F.count_if(F.col("shipped_date") > F.col("required_date")).alias("n_late"),
        F.avg(days).alias("mean_days"),
        F.median(days).alias("median_days"),
        F.sum("freight").cast(AMOUNT).alias("freight"),
    )
    waiting = h.where(F.col("shipped_date").isNull()).select("order_id", *keys)
    net = net_amount("quantity", "unit_price", "discount")
    open_lines = details.select("order_id", net.alias("net")).join(waiting, "order_id")
    open_amounts = open_lines.groupBy(*keys).agg(F.round(F.sum("net"), 2).cast(AMOUNT).alias("open_amount"))
    names = shippers.select("shipper_id", "company_name")
    return orders.join(open_amounts, keys, "left").join(names, "shipper_id").select(
        "year",
        "month",
        F.col("shipper_id").cast("int"),
        "company_name",
        "n_orders",
        "n_shipped",
        "n_late",
        "mean_days",
        "median_days",
        "freight",
        "open_amount",
    )


def sales_cube(fact_sales: DataFrame, dim_date: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Sales by year, category and customer country, with all subtotals.

    The fact is reduced to a row per year, category and customer. All rows of a customer, few by
    then, are brought together, so that each total counts them once where they lie; what is
    shuffled after that has a row per total and task. ``grouped_by`` names the columns of a total,
    which tells a NULL country from a subtotal over all countries.
    """
    per_customer = (
        fact_sales.join(dim_date.select("date_id", "year"), "date_id")
        .groupBy("year", "category_id", "customer_id")
        .agg(
            F.sum("total_amount").alias("amount"),
            F.sum("quantity_sold").alias("quantity"),
            F.count(F.lit(1)).alias("n_lines"),
        )
        .repartition(planned_partitions(fact_sales.sparkSession), "customer_id")
    )
    dims = ["year", "category_id", "country"]
    totals = [
        F.struct(F.lit(",".join(kept)).alias("grouped_by"), *[(F.col(c) if c in kept else F.lit(None)).alias(c) for c in dims])
        for n in range(len(dims) + 1)
        for kept in combinations(dims, n)
    ]
    measures = ["amount", "quantity", "n_lines"]
    shares = (
        per_customer.join(dim_customer.select("customer_id", "country"), "customer_id")
        .select("customer_id", *measures, F.explode(F.array(*totals)).alias("total"))
        .select("customer_id", *measures, "total.*")
        .groupBy("customer_id", "grouped_by", *dims)
        .agg(*[F.sum(m).alias(m) for m in measures])
    )
    return (
        shares.groupBy("grouped_by", *dims)
        .agg(
            F.sum("amount").cast(AMOUNT).alias("amount"),
            F.sum("quantity").alias("quantity"),
            F.count(F.lit(1)).alias("n_customers"),
            F.sum("n_lines").alias("n_lines"),
        )
        .select("grouped_by", *dims, "amount", "quantity", "n_customers", "n_lines")
    )


def customer_cohorts(fact_customer_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: customers who bought, their share and revenue."""
    month = F.trunc("date", "MM")
    monthly = (
        fact_customer_sales.join(dim_date.select("date_id", "date"), "date_id")
        .groupBy("customer_id", month.alias("active_month"))
        .agg(F.sum("total_amount").alias("amount"))
    )
    start = F.min("active_month").over(Window.partitionBy("customer_id"))
    since = F.months_between("active_month", "cohort_month").cast("int")
    cohorts = (
        monthly.withColumn("cohort_month", start)
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("n_customers"), F.sum("amount").cast(AMOUNT).alias("amount"))
    )
    # every customer of a cohort is active in its first month
    first = F.when(F.col("months_since") == 0, F.col("n_customers"))
    sized = cohorts.withColumn("cohort_size", F.max(first).over(Window.partitionBy("cohort_month")))
    return sized.select(
        "cohort_month",
        "months_since",
        "n_customers",
        "cohort_size",
        (F.col("n_customers") / F.col("cohort_size")).alias("retention"),
        "amount",
    )


def product_companions(details: DataFrame, headers: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """For each product, the ``k`` products most often bought in the same order.

    Ties go to the smaller id. Each pair of an order's distinct products is counted once, as
    (smaller, larger), and turned round after counting. Spark keeps each task's best ``k``
    per product before the shuffle of the ranking, so a product with many companions does
    not fill one task. An order makes more pairs than it has lines, so orders are dealt to
    a fixed number of parts, which adaptive execution doesn't join by their small size. Which
    of the two repartitions has effect depends on how lines and headers are joined.
    """
    parts = planned_partitions(details.sparkSession)
    dated = headers.where(F.col("order_date").isNotNull()).select("order_id").repartition(parts, "order_id")
    lines = dimension_filter(details.select("order_id", "product_id"), products, "product_id")
    lines = lines.repartition(parts, "order_id")
    baskets = dimension_filter(lines, dated, "order_id").distinct()
    larger = baskets.select("order_id", F.col("product_id").alias("companion_id"))
    counted = (
        baskets.join(larger, "order_id")
        .where(F.col("product_id") < F.col("companion_id"))
        .groupBy("product_id", "companion_id")
        .agg(F.count(F.lit(1)).alias("n_orders"))
    )

    def pair(a: str, b: str) -> Column:
        return F.struct(F.col(a).alias("product_id"), F.col(b).alias("companion_id"), "n_orders")

    both = counted.select(F.inline(F.array(pair("product_id", "companion_id"), pair("companion_id", "product_id"))))
    order = Window.partitionBy("product_id").orderBy(F.desc("n_orders"), "companion_id")
    best = both.withColumn("companion_rank", F.row_number().over(order)).where(F.col("companion_rank") <= k)
    sizes = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_own"))
    companions = sizes.join(products.select("product_id", "product_name"), "product_id").select(
        F.col("product_id").alias("companion_id"),
        F.col("product_name").alias("companion_name"),
        F.col("n_own").alias("n_companion"),
    )
    n_all = baskets.agg(F.count_distinct("order_id")).scalar()
    share = F.col("n_orders") / F.col("n_own")
    return best.join(sizes, "product_id").join(companions, "companion_id").select(
        F.col("product_id").cast("int"),
        "companion_rank",
        F.col("companion_id").cast("int"),
        "companion_name",
        "n_orders",
        share.alias("share"),
        (share / (F.col("n_companion") / n_all)).alias("lift"),
    )
