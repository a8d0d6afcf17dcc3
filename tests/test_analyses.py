"""Teams, the sales fact by shipping day and the refresh of daily facts, beyond their SQL."""

from __future__ import annotations

import datetime

from starmart import jobs, specs
from starmart.operators import joins
from starmart.plans import analyses, daily_refresh
from starmart.plans.dimensions import dimension_rows
from starmart.plans.facts import fact_rows
from starmart.session import planned_partitions
from starmart.sources.tables import read_load_logs, read_sources

from .builders import day, frame, header, line
from .conftest import diff, duck, rows


def test_teams_follow_long_chains_and_circles(spark):
    # 1 <- 2 <- ... <- 9 is a chain, 20 and 21 report to each other, 30 to nobody known
    bosses = {1: None, **{n: n - 1 for n in range(2, 10)}, 20: 21, 21: 20, 30: 99}
    staff = frame(spark, "employees", [{"employee_id": e, "reports_to": b} for e, b in bosses.items()])
    chain = {(lead, e) for lead in range(1, 10) for e in range(lead, 10)}
    circle = {(20, 20), (20, 21), (21, 20), (21, 21)}
    assert sorted(map(tuple, analyses.teams(staff).collect())) == sorted(chain | circle | {(30, 30)})


def test_teams_of_no_employees(spark):
    assert analyses.teams(frame(spark, "employees", [])).collect() == []


def test_sales_by_ship_date_are_the_sales_with_shipping_days(spark, small_dir):
    got = jobs.fact_sales_by_ship_date(spark, small_dir).cache()
    ids = {r[0] for r in got.select("fact_sales_id").collect()}
    assert ids == set(range(1, got.count() + 1))
    sources = read_sources(spark, small_dir)
    sales = fact_rows("fact_sales", sources, dimension_rows("dim_date", sources))
    plain, want = rows(got.select(*sales.columns)), rows(sales)
    assert plain == want, diff(plain, want)
    lo = duck(small_dir).execute("SELECT min(order_date) FROM order_headers").fetchone()[0]
    same_day = {
        (o - lo).days + 1: {None if s is None else (s - lo).days + 1 for s in shipped}
        for o, shipped in duck(small_dir)
        .execute("SELECT order_date, list(shipped_date) FROM order_headers WHERE order_date IS NOT NULL GROUP BY 1")
        .fetchall()
    }
    pairs = got.select("date_id", "ship_date_id").distinct().collect()
    assert all(s in same_day[d] for d, s in pairs)
    assert any(s is None for _, s in pairs)
    assert [c for c in got.columns] == specs.FACT_SALES_BY_SHIP_DATE.names


def test_refresh_equals_a_full_load_and_repeats_without_change(spark):
    """Made-up loads: a late line for an old day, a late header, and a line without a load time."""
    noon = datetime.datetime(2026, 7, 1)
    before, after = noon - datetime.timedelta(hours=1), noon
    sources = {
        "order_headers": frame(spark, "order_headers", [header(n, "AAAAA", day(n)) for n in (1, 2, 3)]),
        "header_loads": frame(
            spark,
            "header_loads",
            [{"order_id": o, "loaded_at": t} for o, t in ((1, before), (1, after), (2, after), (3, before))],
        ),
        "line_loads": frame(
            spark,
            "line_loads",
            [
                line(o, p, "10.00", 1, 0.0) | {"loaded_at": t}
                for o, p, t in ((1, 1, before), (1, 2, after), (2, 1, before), (3, 1, before), (3, 1, None))
            ],
        ),
        "products": frame(spark, "products", [{"product_id": 1, "supplier_id": 1}, {"product_id": 2}]),
        "customers": frame(spark, "customers", [{"customer_id": "AAAAA"}]),
    }
    calendar = dimension_rows("dim_date", sources)
    days = daily_refresh.changed_days(sources, noon, calendar)
    assert sorted(r[0] for r in days.collect()) == [1, 2]
    for name in daily_refresh.DAILY_FACTS:
        stored = fact_rows(name, daily_refresh.loaded_sources(sources, noon), calendar)
        once = daily_refresh.refreshed(name, stored, sources, days, calendar)
        twice = daily_refresh.refreshed(name, once, sources, days, calendar)
        full = fact_rows(name, daily_refresh.loaded_sources(sources), calendar)
        assert rows(once) == rows(twice) == rows(full)
    changed = daily_refresh.changes("fact_customer_sales", fact_rows(
        "fact_customer_sales", daily_refresh.loaded_sources(sources, noon), calendar), full)
    assert {r.change: r.n_rows for r in changed.collect()} == {"inserted": 1, "updated": 1, "unchanged": 1}


def test_load_logs_keep_times_as_stored(spark, small_dir):
    logs = read_load_logs(spark, small_dir)
    assert dict(logs["line_loads"].dtypes)["loaded_at"] == "timestamp_ntz"


def test_best_seller_meets_its_supplier_once_a_day(spark, tmp_path, monkeypatch):
    # Product 1 is on 50 lines of one day, product 2 on one line.
    feeds = {
        "order_details": [line(o, 1, "2.00", 1, 0.0) for o in range(50)] + [line(0, 2, "2.00", 1, 0.0)],
        "order_headers": [header(o, "ABCDE", day(0)) for o in range(50)],
        "products": [{"product_id": p, "supplier_id": 7} for p in (1, 2)],
    }
    for name in specs.SOURCES:
        frame(spark, name, feeds.get(name, [])).write.parquet(f"{tmp_path}/{name}.parquet")
    looked_up = []
    lookup = joins.line_supplier_lookup
    monkeypatch.setattr(joins, "line_supplier_lookup", lambda df, p: looked_up.append(df.count()) or lookup(df, p))
    assert rows(jobs.grouped_count_distinct(spark, str(tmp_path))) == {(day(0), 7, 2, 51): 1}
    assert looked_up == [2]


def test_orders_keep_their_parts_when_they_are_paired(spark):
    """Pairs need more memory than the lines they come from, so small parts are not joined."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "37")
    assert planned_partitions(session) == 37
    details = frame(session, "order_details", [line(1, p, "1.00", 1, 0.0) for p in (1, 2)])
    headers, products = frame(session, "order_headers", [header(1, "A", day(0))]), frame(session, "products", [])
    plan = analyses.product_companions(details, headers, products)._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [order_id" in plan and ", 37" in plan


def test_sales_cube_shuffles_totals_not_copies_of_customers(spark, capsys):
    """Rows are copied for the eight kinds of total only after a customer's rows have met."""
    fact = spark.range(1000).selectExpr(
        "1 AS date_id", "CAST(id % 7 AS int) AS category_id", "CAST(id % 100 AS string) AS customer_id",
        "CAST(1 AS decimal(10,2)) AS total_amount", "1 AS quantity_sold",
    )
    days = spark.createDataFrame([(1, 2024)], "date_id int, year int")
    customers = spark.range(100).selectExpr("CAST(id AS string) AS customer_id", "IF(id < 50, 'A', NULL) AS country")
    cube = analyses.sales_cube(fact, days, customers)
    got = {(r.grouped_by, r.country): (r.n_customers, r.n_lines) for r in cube.where("category_id IS NULL").collect()}
    assert got[("", None)] == (100, 1000)
    assert got[("country", "A")] == got[("country", None)] == (50, 500)
    cube.explain()
    plan = capsys.readouterr().out
    # An upper line is a later step: the copies are followed by one shuffle, that of the totals.
    assert plan[: plan.index("Generate explode")].count("Exchange") == 1
