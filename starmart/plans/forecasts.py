"""Forecasts from past orders: weekly demand per product, and who will order again.

Each forecast is learned twice: once from all data, for the days ahead, and once from what was
known some weeks earlier, so that its error can be read from the same table.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import date_bounds
from ..operators.joins import dimension_filter

#: Weeks that a demand forecast covers, and weeks that it takes a product's usual demand from.
AHEAD, YEAR = 12, 52
#: Days within which a customer should order again.
AGAIN_DAYS = 91
TRAITS = ("n_orders", "n_recent", "days_since_last", "days_since_first")


def product_demand(details: DataFrame, headers: DataFrame, products: DataFrame) -> DataFrame:
    """Weekly quantity and forecast of each product, for the last and the next ``AHEAD`` weeks.

    A forecast lies between the product's weekly mean of the last year and that of the last
    ``AHEAD`` weeks. How far it follows the recent one is learned over all products: the
    least-squares weight by which the recent mean would have foretold the weeks after it. Week 0
    ends on the last order date. Products without sales in the year before the tested weeks
    have no rows.
    """
    last = date_bounds(headers).select("hi").scalar()
    week = F.floor((F.datediff("order_date", last) + 6) / 7).cast("int")
    dated = headers.where(F.col("order_date").isNotNull()).select("order_id", week.alias("week"))
    lines = dimension_filter(details.select("order_id", "product_id", "quantity"), products, "product_id")
    # Older weeks are in no mean.
    weekly = (
        lines.join(dated.where(F.col("week") > -2 * AHEAD - YEAR), "order_id")
        .groupBy("product_id", "week")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"))
    )

    def mean(end: int, weeks: int) -> Column:
        inside = F.col("week").between(end - weeks + 1, end)
        return F.sum(F.when(inside, F.col("quantity")).otherwise(0)) / weeks

    ends = (0, -AHEAD, -2 * AHEAD)
    tested = F.col("week").between(1 - AHEAD, 0)
    means = weekly.groupBy("product_id").agg(
        *[mean(e, YEAR).alias(f"year_{-e}") for e in ends],
        *[mean(e, AHEAD).alias(f"recent_{-e}") for e in ends],
        F.count_if(F.col("week").between(1 - AHEAD - YEAR, -AHEAD)).alias("n_weeks"),
        F.map_from_entries(F.collect_list(F.when(tested, F.struct("week", "quantity")))).alias("sold"),
    )

    def forecast(back: int) -> Column:
        before = back + AHEAD
        change = F.col(f"recent_{before}") - F.col(f"year_{before}")
        followed = F.sum(change * (F.col(f"recent_{back}") - F.col(f"year_{before}"))) / F.nullif(
            F.sum(change * change), F.lit(0.0)
        )
        bounded = F.least(F.greatest(F.coalesce(followed, F.lit(0.0)), F.lit(0.0)), F.lit(1.0))
        weight = means.select(bounded.alias("weight")).scalar()
        usual = F.col(f"year_{back}")
        return F.greatest(usual + weight * (F.col(f"recent_{back}") - usual), F.lit(0.0))

    rows = means.where("n_weeks > 0").select(
        F.col("product_id").cast("int"),
        F.explode(F.sequence(F.lit(1 - AHEAD), F.lit(AHEAD))).alias("week"),
        "sold",
        forecast(AHEAD).alias("tested"),
        forecast(0).alias("ahead"),
    )
    known = F.col("week") <= 0
    return rows.select(
        "product_id",
        F.date_add(last, F.col("week") * 7 - 6).alias("week_start"),
        F.when(known, F.coalesce(F.try_element_at("sold", F.col("week")), F.lit(0))).alias("quantity"),
        F.when(known, F.col("tested")).otherwise(F.col("ahead")).alias("forecast"),
    )


def order_histories(headers: DataFrame, customers: DataFrame, days: int = AGAIN_DAYS) -> DataFrame:
    """Per cut date and customer: the orders up to it, and whether one followed within ``days``.

    The cut dates are the last order date and those ``days`` and twice ``days`` before it
    (``steps`` 0, 1 and 2). Orders are only counted, so tasks pre-aggregate busy customers.
    """
    last = date_bounds(headers).select("hi").scalar()
    orders = dimension_filter(headers.select("customer_id", "order_date"), customers, "customer_id")
    cuts = orders.where(F.col("order_date").isNotNull()).select(
        "*", F.explode(F.array(*map(F.lit, range(3)))).alias("steps")
    )
    cuts = cuts.withColumn("cut_date", F.date_sub(last, F.col("steps") * days))
    age = F.datediff("cut_date", "order_date")
    return (
        cuts.groupBy("steps", "cut_date", "customer_id")
        .agg(
            F.count_if(age >= 0).alias("n_orders"),
            F.count_if((age >= 0) & (age < days)).alias("n_recent"),
            F.min(F.when(age >= 0, age)).alias("days_since_last"),
            F.max(age).alias("days_since_first"),
            (F.count_if((age < 0) & (age >= -days)) > 0).alias("followed"),
        )
        .where("n_orders > 0")
    )


def with_probability(rows: DataFrame, examples: DataFrame) -> DataFrame:
    """Adds ``probability`` that an order follows, learned from the outcomes of ``examples``.

    A logistic regression over the logarithms of the traits. Where all examples went one way,
    or there are none, everybody gets their share, counted with one further case each way.
    """
    yes, n = examples.agg(F.count_if("followed"), F.count("*")).first()
    if yes in (0, n):
        return rows.withColumn("probability", F.lit((yes + 1) / (n + 2)))
    logs = [f"log_{t}" for t in TRAITS]
    assembler = VectorAssembler(inputCols=logs, outputCol="traits")

    def traits(df: DataFrame) -> DataFrame:
        return assembler.transform(df.select("*", *[F.log1p(t).alias(f"log_{t}") for t in TRAITS]))

    model = LogisticRegression(featuresCol="traits", labelCol="label", regParam=0.001, maxIter=50)
    fitted = model.fit(traits(examples).select("traits", F.col("followed").cast("double").alias("label")))
    scored = fitted.transform(traits(rows)).withColumn("probability", vector_to_array("probability")[1])
    return scored.select(*rows.columns, "probability")


def customer_reorder_risk(headers: DataFrame, customers: DataFrame) -> DataFrame:
    """How likely each customer is to order again, as of the last order date and a quarter earlier.

    Each cut date's model learns from the cut before it, whose outcomes were known by then.
    """
    histories = order_histories(headers, customers).checkpoint()
    now, tested, before = (histories.where(F.col("steps") == s) for s in range(3))
    scored = with_probability(now, tested).withColumn("followed", F.lit(None).cast("boolean"))
    return scored.union(with_probability(tested, before)).select(
        "cut_date",
        "customer_id",
        "n_orders",
        F.date_sub("cut_date", F.col("days_since_last")).alias("last_order_date"),
        F.col("followed").alias("ordered_again"),
        "probability",
    )
