"""Reports over the marts: monthly, quarterly, weekly and lifetime views.

Each report takes the stored mart tables (or the rows a load would write) as
DataFrames. Dimensions are joined after the fact has been reduced to its report
grain wherever the grain allows, so the join meets a few rows per group rather than
every fact row. Sums of the rounded per-row money columns are exact decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import to_money

# Products are spread over this many buckets per month when picking the top ten,
# so that no single task ranks every product of a month.
TOP_BUCKETS = 64


def _calendar(dim_date: DataFrame, *cols: str) -> DataFrame:
    return dim_date.select("date_id", *cols)


def monthly_category_sales(fact_sales: DataFrame, dim_date: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Per calendar month and category: revenue, tax, quantity and line count."""
    per_day = fact_sales.groupBy("date_id", "category_id").agg(
        F.sum("total_amount").alias("amount"),
        F.sum("tax_amount").alias("tax"),
        F.sum("quantity_sold").alias("quantity"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    dated = per_day.join(_calendar(dim_date, "year", "month"), "date_id", "inner")
    monthly = dated.groupBy("year", "month", "category_id").agg(
        F.sum("amount").cast("decimal(20,2)").alias("amount"),
        F.sum("tax").cast("decimal(20,2)").alias("tax"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("n_lines").cast("bigint").alias("n_lines"),
    )
    cats = dim_category.select("category_id", "category_name")
    return monthly.join(cats, "category_id", "inner").select(
        "year", "month", "category_id", "category_name", "amount", "tax", "quantity", "n_lines"
    )


def supplier_country_sales(
    fact_supplier_purchases: DataFrame, dim_supplier: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Per calendar year and supplier country: revenue, suppliers and supplier-days."""
    f = fact_supplier_purchases.where(F.col("supplier_id").isNotNull())
    per_year = (
        f.join(_calendar(dim_date, "year"), "date_id", "inner")
        .groupBy("year", "supplier_id")
        .agg(F.sum("total_purchase_amount").alias("amount"), F.count(F.lit(1)).alias("days"))
    )
    sup = dim_supplier.select("supplier_id", "country")
    return (
        per_year.join(sup, "supplier_id", "inner")
        .groupBy("year", "country")
        .agg(
            F.sum("amount").cast("decimal(20,2)").alias("amount"),
            F.count(F.lit(1)).alias("n_suppliers"),
            F.sum("days").cast("bigint").alias("supplier_days"),
        )
    )


def quarterly_employee_sales(fact_sales: DataFrame, dim_employee: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per calendar quarter and employee: revenue, quantity, customers and lines.

    Distinct customers need the customer in the grouping, so the fact is first
    reduced to one row per (day, employee, customer).
    """
    per_day = fact_sales.groupBy("date_id", "employee_id", "customer_id").agg(
        F.sum("total_amount").alias("amount"),
        F.sum("quantity_sold").alias("quantity"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    dated = per_day.join(_calendar(dim_date, "year", "quarter"), "date_id", "inner")
    quarterly = dated.groupBy("year", "quarter", "employee_id").agg(
        F.sum("amount").cast("decimal(20,2)").alias("amount"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.sum("n_lines").cast("bigint").alias("n_lines"),
    )
    emp = dim_employee.select("employee_id", "last_name", "first_name")
    return quarterly.join(emp, "employee_id", "inner").select(
        "year", "quarter", "employee_id", "last_name", "first_name", "amount", "quantity", "n_customers", "n_lines"
    )


def shipper_weekly_volume(fact_sales: DataFrame, dim_shipper: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per calendar year, ISO week as stored in the calendar, and shipper."""
    per_day = fact_sales.groupBy("date_id", "shipper_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity_sold").alias("quantity"),
        F.sum("total_amount").alias("amount"),
    )
    dated = per_day.join(_calendar(dim_date, "year", "week_of_year"), "date_id", "inner")
    weekly = dated.groupBy("year", "week_of_year", "shipper_id").agg(
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("amount").cast("decimal(20,2)").alias("amount"),
    )
    shp = dim_shipper.select("shipper_id", "company_name")
    return weekly.join(shp, "shipper_id", "inner").select(
        "year", "week_of_year", "shipper_id", "company_name", "n_lines", "quantity", "amount"
    )


def top_products_by_month(
    fact_product_sales: DataFrame, dim_date: DataFrame, dim_product: DataFrame, k: int = 10
) -> DataFrame:
    """The ``k`` best-selling products of each calendar month by revenue.

    Ties go to the smaller product id. The ranking is exact but runs in two steps:
    products of a month are split over hash buckets and each bucket keeps its own
    top ``k``, then the month ranks only those candidates. A month's products never
    sit in one task, however many there are.
    """
    dated = fact_product_sales.join(_calendar(dim_date, "year", "month"), "date_id", "inner")
    monthly = dated.groupBy("year", "month", "product_id").agg(
        F.sum("total_sales").cast("decimal(20,2)").alias("sales"),
        F.sum("quantity_sold").cast("bigint").alias("quantity"),
    )
    monthly = monthly.where(F.col("sales").isNotNull())
    order = [F.col("sales").desc(), F.col("product_id").asc()]
    bucket = F.pmod(F.xxhash64("product_id"), F.lit(TOP_BUCKETS))
    local = Window.partitionBy("year", "month", "_b").orderBy(*order)
    candidates = (
        monthly.withColumn("_b", bucket)
        .withColumn("_r", F.row_number().over(local))
        .where(F.col("_r") <= k)
        .drop("_b", "_r")
    )
    final = Window.partitionBy("year", "month").orderBy(*order)
    ranked = candidates.withColumn("rank_in_month", F.row_number().over(final)).where(
        F.col("rank_in_month") <= k
    )
    names = dim_product.select("product_id", "product_name")
    return ranked.join(names, "product_id", "left").select(
        "year", "month", F.col("rank_in_month").cast("int"), "product_id", "product_name", "sales", "quantity"
    )


def customer_summary(fact_customer_sales: DataFrame, dim_date: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Lifetime revenue, quantity, orders and first and last active day per customer."""
    dated = fact_customer_sales.join(_calendar(dim_date, "date"), "date_id", "inner")
    per_customer = dated.groupBy("customer_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("total_amount").cast("decimal(20,2)").alias("amount"),
        F.sum("total_quantity").cast("bigint").alias("quantity"),
        F.sum("number_of_transactions").cast("bigint").alias("transactions"),
    )
    cust = dim_customer.select("customer_id", "company_name")
    return per_customer.join(cust, "customer_id", "inner").select(
        "customer_id", "company_name", "first_date", "last_date", "active_days", "amount", "quantity", "transactions"
    )


def fact_amount_reconciliation(
    dim_date: DataFrame,
    fact_supplier_purchases: DataFrame,
    exact_product_sales: DataFrame,
    fact_customer_sales: DataFrame,
    fact_sales: DataFrame,
) -> DataFrame:
    """Per calendar day, the revenue each of the four facts reports side by side.

    ``exact_product_sales`` is the product fact before its amounts are rounded to cents. It
    gives both the fact's revenue and the day's exact total, rounded once. Each fact is reduced to one row per day before
    the days are combined, so the combine sees at most one row per day and fact.
    """
    money = "decimal(38,2)"

    def per_day(df: DataFrame, col: str, name: str) -> DataFrame:
        return df.groupBy("date_id").agg(F.sum(col).cast(money).alias(name))

    products = exact_product_sales.groupBy("date_id").agg(
        F.sum(to_money("total_sales", "total_sales")).cast(money).alias("product_amount"),
        F.round(F.sum("total_sales"), 2).cast(money).alias("unrounded_amount"),
    )
    parts = [
        products,
        per_day(fact_supplier_purchases, "total_purchase_amount", "supplier_amount"),
        per_day(fact_customer_sales, "total_amount", "customer_amount"),
        per_day(fact_sales, "total_amount", "line_amount"),
    ]
    days = parts[0]
    for p in parts[1:]:
        days = days.join(p, "date_id", "full_outer")
    return days.join(_calendar(dim_date, "date"), "date_id", "inner").select(
        "date",
        "supplier_amount",
        "product_amount",
        "customer_amount",
        "line_amount",
        "unrounded_amount",
    )
