"""Money, calendar and key functions on small rows built here."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starmart.functions import dates, money
from starmart.operators.keys import number_stored, store_in_order, surrogate_key

from .builders import f32


def one(spark, expr, ddl, values):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_real_to_decimal_keeps_six_digits(spark):
    values = [0.15, 0.05, 0.0333333, 0.125, 0.0, None, 0.33]
    got = one(spark, money.real_to_decimal("x"), "x float", [f32(v) for v in values])
    want = [Decimal("0.15"), Decimal("0.05"), Decimal("0.0333333"), Decimal("0.125"), Decimal(0), None, Decimal("0.33")]
    assert got == want


def test_net_amount_is_exact(spark):
    df = spark.createDataFrame([(3, Decimal("12.50"), f32(0.15)), (1, None, 0.0)], "q int, p decimal(10,2), d float")
    got = [r[0] for r in df.select(money.net_amount("q", "p", "d")).collect()]
    assert got == [Decimal("31.875"), None]


def test_to_money_rounds_half_away_from_zero(spark):
    got = one(spark, money.to_money(F.col("x")), "x decimal(20,4)", [Decimal("0.005"), Decimal("-0.005"), Decimal("2.675")])
    assert got == [Decimal("0.01"), Decimal("-0.01"), Decimal("2.68")]


def test_to_money_fails_beyond_money_range(spark):
    df = spark.createDataFrame([(Decimal("100000000.00"),)], "x decimal(20,2)")
    with pytest.raises(PySparkException):
        df.select(money.to_money(F.col("x"))).collect()


def test_tax_from_unrounded_net(spark):
    # 0.045 net: the net rounds to 0.05, its tax 0.0045 rounds to 0.00.
    got = one(spark, money.to_money(money.tax_amount(F.col("x"))), "x decimal(20,4)", [Decimal("0.045"), Decimal("0.05")])
    assert got == [Decimal("0.00"), Decimal("0.01")]


def test_iso_week_keeps_calendar_year(spark):
    days = [datetime.date(2024, 12, 30), datetime.date(2021, 1, 3), datetime.date(2020, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "date date")
    got = [tuple(r) for r in dates.date_parts(df, "date").select("year", "week_of_year", "quarter").collect()]
    assert got == [(2024, 1, 4), (2021, 53, 1), (2020, 53, 4)]


def test_date_spine_has_no_gaps(spark):
    b = spark.createDataFrame([(datetime.date(2024, 2, 27), datetime.date(2024, 3, 2))], "lo date, hi date")
    got = [r[0] for r in dates.date_spine(b).collect()]
    assert got == [datetime.date(2024, 2, 27) + datetime.timedelta(days=i) for i in range(5)]


def test_date_spine_of_no_dates_is_empty(spark):
    b = spark.createDataFrame([(None, None)], "lo date, hi date")
    assert dates.date_spine(b).count() == 0


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_ordered_keys_are_dense_and_independent_of_partitioning(spark, parts):
    values = [5, 1, None, 9, 3, 3, 7, 2, 8, 100]
    df = spark.createDataFrame([(v,) for v in values], "v bigint").repartition(parts)
    keyed = surrogate_key(df, "k", ["v"]).collect()
    assert sorted(r.k for r in keyed) == list(range(1, len(values) + 1))
    ranked = sorted(keyed, key=lambda r: r.k)
    non_null = [r.v for r in ranked if r.v is not None]
    assert non_null == sorted(non_null) and ranked[-1].v is None


def test_keys_repeat_from_run_to_run(spark):
    rows = [(i % 4, i) for i in range(50)]
    a = surrogate_key(spark.createDataFrame(rows, "g int, i int").repartition(5), "k", ["g", "i"])
    b = surrogate_key(spark.createDataFrame(rows[::-1], "g int, i int").repartition(2), "k", ["g", "i"])
    ka = {(r.g, r.i): r.k for r in a.collect()}
    kb = {(r.g, r.i): r.k for r in b.collect()}
    assert ka == kb and sorted(ka.values()) == list(range(1, 51))


def test_keys_continue_after_a_start(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "v int")
    keys = sorted(r.k for r in surrogate_key(df, "k", ["v"], start=41).collect())
    assert keys == list(range(41, 51))


def test_real_to_decimal_matches_exact_rounding_of_random_floats(spark):
    import random
    from decimal import ROUND_HALF_EVEN

    rng = random.Random(7)
    values = sorted({f32(rng.random() * 9.99 * 10 ** rng.randint(-9, 0)) for _ in range(20000)})
    got = one(spark, money.real_to_decimal("x"), "x float", values)
    for v, g in zip(values, got):
        exact = Decimal(v)
        places = max(exact.adjusted() - 5, -12)
        assert g == exact.quantize(Decimal(1).scaleb(places), rounding=ROUND_HALF_EVEN), v


def test_stored_keys_survive_a_change_of_cores(spark):
    """Scans cut into more partitions than before still find every row with its key."""
    setting = "spark.sql.leafNodeDefaultParallelism"
    df = spark.range(200_000).select((F.col("id") % 7).alias("g"), F.col("id").alias("i"))
    try:
        spark.conf.set(setting, 2)
        keyed = number_stored(store_in_order(df, ["g", "i"]).rows, "k", 11)
        spark.conf.set(setting, 16)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
        got = keyed.agg(F.count("*"), F.min("k"), F.max("k"), F.count_distinct("k")).first()
        assert tuple(got) == (200_000, 11, 200_010, 200_000)
    finally:
        spark.conf.unset(setting)
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_an_outlier_does_not_crowd_the_other_rows(spark):
    df = spark.range(50_000).union(spark.range(1).select(F.lit(10**15)))
    stored = store_in_order(df, ["id"]).rows
    sizes = [r["count"] for r in stored.groupBy("_key_partition").count().collect()]
    assert max(sizes) < 25_000 or len(sizes) == 1
