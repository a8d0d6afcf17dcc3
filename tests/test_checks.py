"""Check reports and mart counts on small made-up feeds, with their results written out."""

from __future__ import annotations

import pytest

from starmart import specs
from starmart.operators import quality
from starmart.plans import checks, warehouse
from starmart.plans.facts import fact_raw
from starmart.plans.warehouse import (
    CUSTOMER_MART,
    PRODUCT_MART,
    SALES_MART,
    SUPPLIER_MART,
    Warehouse,
    load_mart,
    rebuild_marts,
    stage_all,
)
from starmart.session import StoredCopy
from starmart.sources.tables import read_sources

from .builders import day, frame, header, line
from .conftest import rows


def feeds(spark, **changed: list[dict]) -> dict:
    """Three orders of two customers with five lines; a test changes what it is about."""
    content = {
        "categories": [{"category_id": 1, "category_name": "tea"}],
        "customers": [{"customer_id": "AAAAA", "company_name": "a"}, {"customer_id": "BBBBB", "company_name": "b"}],
        "employees": [{"employee_id": 1, "last_name": "x", "first_name": "y"}],
        "shippers": [{"shipper_id": 1, "company_name": "s"}],
        "suppliers": [{"supplier_id": 1, "company_name": "s"}],
        "products": [
            {"product_id": 1, "product_name": "p", "supplier_id": 1, "category_id": 1},
            {"product_id": 2, "product_name": "q", "supplier_id": 1, "category_id": 1},
        ],
        "order_headers": [header(1, "AAAAA", day(0)), header(2, "AAAAA", day(0)), header(3, "BBBBB", day(2))],
        "order_details": [
            line(1, 1, "10.00", 2, 0.0),
            line(1, 2, "5.00", 1, 0.5),
            line(2, 1, "10.00", 1, 0.0),
            line(3, 2, "4.00", 3, 0.25),
            line(3, 2, "4.00", 3, 0.25),
        ],
    }
    return {name: frame(spark, name, rows) for name, rows in (content | changed).items()}


def found(report) -> set[tuple]:
    return {tuple(r) for r in report.collect()}


def test_clean_feeds_have_no_violations(spark):
    assert found(checks.quality_report(feeds(spark))) == set()


@pytest.mark.parametrize(
    ("feed", "rows", "report", "want"),
    [
        (
            "categories",
            [{"category_id": 1, "category_name": "a"}, {"category_id": 1, "category_name": "b"}, {"category_id": None}],
            checks.primary_key_report,
            {("dim_category", "primary_key", "category_id", "1", 2), ("dim_category", "primary_key", "category_id", "NULL", 1)},
        ),
        (
            "shippers",
            [{"shipper_id": None, "company_name": "a"}, {"shipper_id": None, "company_name": "b"}, {"shipper_id": 1}],
            checks.not_null_report,
            {("dim_shipper", "not_null", "shipper_id", "NULL", 2)},
        ),
        (
            "categories",
            [{"category_id": 1, "category_name": "tea" + " " * 13}, {"category_id": 2, "category_name": "é" * 8}],
            checks.length_report,
            {
                ("dim_category", "cut", "category_name", "tea" + " " * 13, 1),
                ("dim_category", "too_long", "category_name", "é" * 8, 1),
            },
        ),
        (
            "order_details",
            [line(1, 1, "99999999.99", 1, 0.0), line(2, 1, "99999999.99", 2, 0.0)],
            checks.range_report,
            {
                ("fact_supplier_purchases", "range", "total_purchase_amount", "299999999.97", 1),
                ("fact_product_sales", "range", "total_sales", "299999999.97", 1),
                ("fact_customer_sales", "range", "total_amount", "299999999.97", 1),
                ("fact_sales", "range", "total_amount", "199999999.98", 1),
            },
        ),
    ],
)
def test_one_defect_per_rule(spark, feed, rows, report, want):
    """Each rule's own report and the report of all rules name the defect."""
    sources = feeds(spark, **{feed: rows})

    def short(r: tuple) -> tuple:
        return (*r[:3], r[3].rstrip("0") if "." in r[3] else r[3], r[4])

    assert {short(r) for r in found(report(sources))} == want
    assert {short(r) for r in found(checks.quality_report(sources))} >= want


def test_sums_near_a_limit_are_found_among_lines_left_out(spark):
    """Only suppliers whose lines could break a limit are summed by day, with all their lines."""
    half = "60000000.00"
    suppliers = [{"supplier_id": n, "company_name": "s"} for n in (1, 2, 3)]
    products = [{"product_id": n, "product_name": "p", "supplier_id": s, "category_id": 1} for n, s in enumerate((1, 1, 2, 3, None, None))]
    lines = [
        *(line(1, n, half, 1, 0.0) for n in (0, 1)),  # together beyond the limit on one day
        *(line(o, 2, half, 1, 0.0) for o in (1, 3)),  # beyond it only over two days
        line(1, 3, "10.00", 1, 0.5),
        *(line(3, n, half, -1, 0.0) for n in (4, 5)),  # products without a supplier, as one group
    ]
    sources = feeds(spark, suppliers=suppliers, products=products, order_details=lines)
    narrowed = checks.doubtful_tables(sources)
    assert {r["product_id"] for r in narrowed["fact_product_sales"].collect()} == {0, 1, 2, 4, 5}
    assert narrowed["fact_sales"].count() == 0
    want = found(checks.range_report(sources, checks.wide_tables(sources)))
    assert {r[0] for r in want} == {"fact_supplier_purchases", "fact_customer_sales"}
    assert found(checks.range_report(sources)) == want


def test_repeated_headers_count_towards_a_limit(spark):
    headers = [header(1, "AAAAA", day(0)), header(1, "AAAAA", day(0))]
    sources = feeds(spark, order_headers=headers, order_details=[line(1, 1, "60000000.00", 1, 0.0)])
    want = found(checks.range_report(sources, checks.wide_tables(sources)))
    assert "fact_product_sales" in {r[0] for r in want}
    assert found(checks.range_report(sources)) == want


def test_ids_beyond_int_are_found_in_every_fact(spark):
    big = 2**31
    products = [{"product_id": big, "product_name": "p", "supplier_id": 1, "category_id": 1}]
    sources = feeds(spark, products=products, order_details=[line(1, big, "1.00", 1, 0.0)])
    want = {(t, "range", "product_id", str(big), 1) for t in ("dim_product", "fact_product_sales", "fact_sales")}
    assert found(checks.range_report(sources)) == want


def test_unknown_supplier_of_a_product(spark):
    """The supplier fact takes suppliers from products, so it can name one that doesn't exist."""
    products = [{"product_id": 1, "product_name": "p", "supplier_id": 9, "category_id": 1}]
    sources = feeds(spark, products=products)
    assert found(checks.quality_report(sources)) == {("fact_supplier_purchases", "foreign_key", "supplier_id", "9", 1)}
    assert ("products", "foreign_key", "supplier_id", "9", 1) in found(checks.source_foreign_keys(sources))


def test_quality_report_joins_only_lines_that_can_violate_a_check(spark, monkeypatch):
    """Lines of known suppliers far from a limit are left out, unless a customer's code is too long."""
    read = []

    def profile(rows, spec, part):
        read.append((spec.name, rows.count()))
        return quality.BatchProfile(rows, spec, part)

    monkeypatch.setattr(checks, "BatchProfile", profile)
    assert found(checks.quality_report(feeds(spark))) == set()
    assert {n for name, n in read if name in ("fact_supplier_purchases", "fact_product_sales", "fact_sales")} == {0}
    long_code = feeds(spark, customers=[{"customer_id": "AAAAAA", "company_name": "a"}], order_headers=[header(1, "AAAAAA", day(0))])
    want = {(t, "too_long", "customer_id", "AAAAAA") for t in ("dim_customer", "fact_customer_sales", "fact_sales")}
    assert {r[:4] for r in found(checks.quality_report(long_code))} == want


def test_first_reason_that_drops_a_line(spark):
    products = [
        {"product_id": 1, "product_name": "p", "supplier_id": 1, "category_id": 1},
        {"product_id": 2, "product_name": "q", "supplier_id": 1, "category_id": 7},
        {"product_id": 3, "product_name": "r", "category_id": 1},
    ]
    headers = [
        header(1, "AAAAA", day(0)), header(2, "AAAAA", None), header(3, "aaaaa", day(0)),
        header(4, "AAAAA", day(0), employee_id=5), header(5, "AAAAA", day(0), ship_via=None),
    ]
    pairs = [(1, 1), (9, 1), (2, 1), (1, None), (3, 1), (4, 1), (5, 1), (1, 2), (1, 3)]
    lines = [line(o, p, "1.00", 1, 0.0) for o, p in pairs]
    got = found(checks.line_fact_coverage(feeds(spark, products=products, order_headers=headers, order_details=lines)))
    sales = ("kept", "no_order", "no_date", "no_product", "no_customer", "no_employee", "no_shipper", "no_category", "no_supplier")
    want = {("fact_sales", reason, 1, 1) for reason in sales}
    for fact in ("fact_supplier_purchases", "fact_product_sales"):
        want |= {(fact, reason, 1, 1) for reason in ("no_order", "no_date", "no_product")} | {(fact, "kept", 6, 6)}
    want |= {("fact_customer_sales", reason, 1, 1) for reason in ("no_order", "no_date", "no_customer")}
    assert got == want | {("fact_customer_sales", "kept", 6, 6)}


@pytest.mark.parametrize(
    ("mart", "want"),
    [
        (SUPPLIER_MART, {("dim_supplier", 1), ("fact_supplier_purchases", 2)}),
        (PRODUCT_MART, {("fact_product_sales", 3)}),
        (CUSTOMER_MART, {("dim_customer", 2), ("fact_customer_sales", 2)}),
        (SALES_MART, {("dim_employee", 1), ("dim_shipper", 1), ("fact_sales", 5)}),
    ],
)
def test_rows_of_each_mart(spark, mart, want):
    assert found(load_mart(Warehouse.fresh(spark, "test"), feeds(spark), *mart)) == want


def test_rebuild_and_reset(spark):
    """Counts and money of a rebuild, tables that can't be declared twice, and a full reset."""
    wh = Warehouse.fresh(spark, "test")
    got = {(r[0], r[1], None if r[2] is None else str(r[2])) for r in rebuild_marts(wh, feeds(spark)).collect()}
    counts = {"dim_date": 3, "dim_category": 1, "dim_product": 2, "dim_supplier": 1, "dim_customer": 2, "dim_employee": 1, "dim_shipper": 1}
    facts = {"fact_supplier_purchases": 2, "fact_product_sales": 3, "fact_customer_sales": 2, "fact_sales": 5}
    # 20.00 + 2.50 + 10.00 + 9.00 + 9.00
    assert got == {(n, c, None) for n, c in counts.items()} | {(n, c, "50.50") for n, c in facts.items()}
    with pytest.raises(Exception, match="already exists"):
        wh.create_tables([specs.DIM_CATEGORY])
    wh.reset()
    assert not [t.name for t in spark.catalog.listTables(wh.db)]
    wh.reset()


def test_snapshots_are_exact_copies(spark, odd_dir):
    sources = read_sources(spark, odd_dir)
    staged = stage_all(Warehouse.fresh(spark, "test"), sources)
    for feed, df in sources.items():
        assert staged[feed].schema.simpleString() == df.schema.simpleString()
        assert rows(staged[feed].drop("picture")) == rows(df.drop("picture"))


def test_keys_are_checked_without_storing_the_facts(spark):
    """Numbering needs all rows in order, but only their places are stored."""
    numbered = checks.numbered_tables(feeds(spark))
    for spec in specs.FACTS:
        assert numbered[spec.name].columns == [spec.primary_key]
        keys = sorted(r[0] for r in numbered[spec.name].collect())
        assert keys and keys == list(range(1, len(keys) + 1))


def test_computed_columns_are_not_stored_before_the_load(spark, monkeypatch):
    """They follow from the other columns, so the batch goes to storage and through its numbering without them."""
    stored = {}

    def copy(df, purpose):
        stored[purpose] = df.columns
        return StoredCopy(df, purpose)

    monkeypatch.setattr(warehouse, "StoredCopy", copy)
    wh = Warehouse.fresh(spark, "test")
    wh.load_all([*[d.name for d in specs.DIMENSIONS], "fact_sales"], feeds(spark))
    loaded = wh.read("fact_sales")
    assert loaded.count() and loaded.where("total_amount is null or tax_amount is null").isEmpty()
    assert not {"total_amount", "tax_amount"} & set(stored["fact_sales"])


def test_daily_facts_share_the_shuffle_of_the_lines(spark, capsys):
    """A query that reads the supplier and the product fact shuffles lines and headers once each."""
    sources = feeds(spark)
    calendar = checks.calendar_rows(sources)
    amounts = [("fact_supplier_purchases", "total_purchase_amount"), ("fact_product_sales", "total_sales")]
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        facts = [fact_raw(name, sources, calendar).select("date_id", amount) for name, amount in amounts]
        facts[0].union(facts[1]).explain()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    plan = capsys.readouterr().out
    reused = [line for line in plan.splitlines() if "ReusedExchange" in line]
    assert any("unit_price" in line for line in reused), plan
