"""All-or-nothing loads into declared tables, snapshots and batch appends."""

from __future__ import annotations

import datetime

import pytest

from starmart import jobs, specs
from starmart.operators.conform import ComputedColumnSupplied, conform, generated_columns
from starmart.operators.joins import order_lines
from starmart.operators.keys import dealt
from starmart.operators.quality import BatchProfile, LoadRejected, MissingParent
from starmart.plans import checks
from starmart.plans.dimensions import dim_category_raw, dim_product_raw
from starmart.plans.warehouse import Warehouse, rebuild_marts, stage_all
from starmart.sources.tables import read_source

from .builders import frame
from .conftest import duck, rows, sql_rows


def test_surrogate_key_job_ranks_order_ids(spark, small_dir):
    got = rows(jobs.surrogate_key(spark, small_dir))
    want = sql_rows(duck(small_dir), "SELECT row_number() OVER (ORDER BY order_id), order_id FROM order_headers")
    assert got == want


def test_second_insert_is_rejected_and_leaves_table(spark, small_dir):
    wh = Warehouse.fresh(spark, "test")
    raw = dim_product_raw(read_source(spark, small_dir, "products"))
    first = rows(wh.insert_select(raw, specs.DIM_PRODUCT))
    with pytest.raises(LoadRejected) as err:
        wh.insert_select(raw, specs.DIM_PRODUCT)
    assert any(v["rule"] == "primary_key" for v in err.value.violations) or "primary" in str(err.value)
    assert rows(wh.read("dim_product")) == first


def test_category_names_cut_only_when_excess_is_spaces(spark):
    # Made-up categories: one padded past 15 characters, one too long with text.
    padded = frame(spark, "categories", [{"category_id": 1, "category_name": "Beverages" + " " * 10}])
    wh = Warehouse.fresh(spark, "test")
    stored = wh.insert_select(dim_category_raw(padded), specs.DIM_CATEGORY).collect()
    assert [r.category_name for r in stored] == ["Beverages      "]

    too_long = frame(
        spark,
        "categories",
        [{"category_id": 2, "category_name": "A" * 16}, {"category_id": 3, "category_name": "ok"}],
    )
    wh2 = Warehouse.fresh(spark, "test")
    with pytest.raises(LoadRejected):
        wh2.insert_select(dim_category_raw(too_long), specs.DIM_CATEGORY)
    assert not wh2.exists("dim_category") or wh2.read("dim_category").count() == 0


def test_repeated_or_null_keys_reject_the_load(spark):
    cats = frame(
        spark,
        "categories",
        [{"category_id": 1, "category_name": "a"}, {"category_id": 1, "category_name": "b"},
         {"category_id": None, "category_name": "c"}],
    )
    wh = Warehouse.fresh(spark, "test")
    with pytest.raises(LoadRejected) as err:
        wh.insert_select(dim_category_raw(cats), specs.DIM_CATEGORY)
    assert len(err.value.violations) >= 2
    assert wh.read("dim_category").count() == 0


def test_calendar_refuses_a_second_load(spark, small_dir):
    s = jobs.read_sources(spark, small_dir)
    wh = Warehouse.fresh(spark, "test")
    wh.load("dim_date", s)
    with pytest.raises(LoadRejected):
        wh.load("dim_date", s)


def test_snapshot_is_kept_when_source_changes(spark, small_dir):
    wh = Warehouse.fresh(spark, "test")
    first = rows(wh.stage("shippers", read_source(spark, small_dir, "shippers")))
    changed = frame(spark, "shippers", [{"shipper_id": 99, "company_name": "new"}])
    assert rows(wh.stage("shippers", changed)) == first


def test_computed_columns_cannot_be_supplied(spark):
    df = spark.createDataFrame([(1, None, 0.0, None)], "quantity_sold int, unit_price decimal(10,2), discount float, total_amount decimal(10,2)")
    with pytest.raises(ComputedColumnSupplied):
        generated_columns(df, specs.FACT_SALES)


def test_batch_append_continues_keys(spark, small_dir):
    fact = jobs.append_fact_sales_batch(spark, small_dir)
    cal = jobs.dim_date(spark, small_dir)
    split = cal.where(f"date = DATE'{datetime.date(2025, 1, 1)}'").select("date_id").first()[0]
    got = fact.select("fact_sales_id", "date_id").collect()
    n1 = sum(1 for r in got if r.date_id < split)
    assert sorted(r.fact_sales_id for r in got) == list(range(1, len(got) + 1))
    assert {r.fact_sales_id for r in got if r.date_id < split} == set(range(1, n1 + 1))
    plain = rows(jobs.fact_sales(spark, small_dir).drop("fact_sales_id"))
    assert rows(fact.drop("fact_sales_id")) == plain


def test_approximate_distinct_counts_are_close(spark, small_dir):
    approx = {(r.date_id, r.supplier_id): r.approx_products for r in jobs.approx_supplier_products(spark, small_dir).collect()}
    exact = {(r.date_id, r.supplier_id): r.number_of_products for r in jobs.fact_supplier_purchases(spark, small_dir).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= max(1, 0.05 * exact[k]) for k in exact)


def test_values_out_of_range_are_reported_in_full(spark):
    """Made-up products: 150 ids beyond the declared integer, each a violation of its own."""
    rows = [{"product_id": 3_000_000_000 + i, "product_name": "p"} for i in range(150)]
    rows.append({"product_id": 1, "product_name": "fits"})
    wh = Warehouse.fresh(spark, "test")
    with pytest.raises(LoadRejected) as err:
        wh.insert_select(dim_product_raw(frame(spark, "products", rows)), specs.DIM_PRODUCT)
    assert err.value.total == 150
    assert spark.table(err.value.report).where("rule = 'range' and column_name = 'product_id'").count() == 150
    assert wh.read("dim_product").count() == 0


def test_reports_cope_with_values_out_of_range(spark, small_dir):
    s = jobs.read_sources(spark, small_dir)
    s["products"] = s["products"].union(frame(spark, "products", [{"product_id": 3_000_000_000, "product_name": "p"}]))
    found = {tuple(r)[:4] for r in checks.quality_report(s).where("table_name = 'dim_product'").collect()}
    assert ("dim_product", "range", "product_id", "3000000000") in found
    assert not {f for f in found if f[1] in ("primary_key", "not_null")}


def test_snapshots_of_lines_and_headers_join_without_a_shuffle(spark, small_dir):
    wh = Warehouse.fresh(spark, "test")
    sources = {n: read_source(spark, small_dir, n) for n in specs.SOURCES}
    stage_all(wh, sources)
    staged = wh.staged_sources()
    for feed in specs.SOURCES:
        assert rows(staged[feed]) == rows(sources[feed])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined = order_lines(staged["order_details"], staged["order_headers"])
    plan = joined._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_facts_need_their_parent_tables(spark, small_dir):
    s = jobs.read_sources(spark, small_dir)
    wh = Warehouse.fresh(spark, "test")
    wh.load("dim_date", s)
    with pytest.raises(MissingParent):
        wh.load("fact_product_sales", s)
    assert wh.read("fact_product_sales").count() == 0


class Stopped(BaseException):
    """Stands for a process that ends in the middle of a load."""


@pytest.mark.parametrize("taken_in", [False, True])
def test_a_stopped_load_leaves_all_rows_or_none(spark, small_dir, monkeypatch, taken_in):
    """All files of the batch are written; the load stops just before or after the table gets them."""
    s = jobs.read_sources(spark, small_dir)
    wh = Warehouse.fresh(spark, "test")
    for name in ("dim_date", "dim_product"):
        wh.load(name, s)
    half = s | {"order_headers": s["order_headers"].where("order_id % 2 = 0")}
    old = rows(wh.load("fact_product_sales", half, batch="first"))
    take_in = Warehouse._take_in

    def stop(self, *args):
        if taken_in:
            take_in(self, *args)
        raise Stopped

    monkeypatch.setattr(Warehouse, "_take_in", stop)
    rest = s | {"order_headers": s["order_headers"].where("order_id % 2 = 1")}
    with pytest.raises(Stopped):
        wh.load("fact_product_sales", rest, batch="second")
    monkeypatch.undo()
    if taken_in:
        with pytest.raises(LoadRejected):
            wh.load("fact_product_sales", rest, batch="second")
    else:
        assert rows(wh.read("fact_product_sales")) == old
        wh.load("fact_product_sales", rest, batch="second")
    ids = [r.fact_sales_id for r in wh.read("fact_product_sales").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1)) and len(ids) > sum(old.values())


def test_a_stopped_rebuild_goes_on_where_it_was(spark, small_dir, monkeypatch):
    s = jobs.read_sources(spark, small_dir)
    whole = Warehouse.fresh(spark, "test")
    rebuild_marts(whole, s, run="monday")
    wh = Warehouse.fresh(spark, "test")
    load = Warehouse.load

    def stop_at_customers(self, name, *args, **options):
        if name == "dim_customer":
            raise Stopped
        return load(self, name, *args, **options)

    monkeypatch.setattr(Warehouse, "load", stop_at_customers)
    with pytest.raises(Stopped):
        rebuild_marts(wh, s, run="monday")
    monkeypatch.undo()
    done = [n for n in specs.LOAD_ORDER if "monday" in wh.loads(n)]
    again: list[str] = []
    monkeypatch.setattr(Warehouse, "load", lambda self, name, *a, **o: again.append(name) or load(self, name, *a, **o))
    report = rows(rebuild_marts(wh, s, run="monday"))
    assert done and sorted(done + again) == sorted(specs.LOAD_ORDER)
    assert report == rows(whole.report(specs.REPORT_ORDER))
    for name in specs.TABLES:
        assert rows(wh.read(name)) == rows(whole.read(name))


def test_a_batch_is_scanned_once_for_its_checks(spark, small_dir):
    """Seven foreign keys, ranges, lengths and row counts come from one scan and one shuffle."""
    path = f"{small_dir}/order_details.parquet"
    raw = spark.read.parquet(path).selectExpr(
        "1 as date_id", "'ALFKI' as customer_id", "product_id", "1 as employee_id", "2 as category_id",
        "3 as shipper_id", "4 as supplier_id", "quantity as quantity_sold", "unit_price", "discount",
    )
    profile = BatchProfile(conform(raw, specs.FACT_SALES, narrow=False), specs.FACT_SALES, dealt(["product_id"], 4))
    plan = profile.counts._jdf.queryExecution().executedPlan().toString()
    plan = plan.split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 1


def test_rebuilds_give_identical_tables(spark, small_dir):
    """Surrogate keys included, also with another number of partitions."""
    stored = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for n in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        wh = Warehouse.fresh(spark, "test")
        rebuild_marts(wh, jobs.read_sources(spark, small_dir))
        stored.append({t: rows(wh.read(t)) for t in specs.TABLES})
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert stored[0] == stored[1]
    n = sum(stored[0]["fact_sales"].values())
    position = specs.FACT_SALES.names.index("fact_sales_id")
    assert sorted(r[position] for r in stored[0]["fact_sales"]) == list(range(1, n + 1))
