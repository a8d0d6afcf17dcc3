"""Continuous loads over feed folders that grow between runs.

Each refresh processes what has arrived and stops; the next one restarts from the
checkpoint. The results are checked against a brute-force computation in Python
over all rows, after the last delivery and again after a run with nothing new.
"""

from __future__ import annotations

import uuid
from collections import Counter, defaultdict

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.types import IntegerType, LongType, StructType

from starmart.session import shared_dir
from starmart.streaming import change_log, loads, refresh

from .builders import cents, day, frame, header, line, net

# Made-up orders: the first delivery brings lines of orders 1, 2 and 9 but only the
# header of order 1; order 2's header arrives in the second, with a late line and a repeated line
# for order 1; order 9 never gets a header, and order 5 has no date.
DELIVERIES = [
    (
        [
            line(1, 10, "12.50", 3, 0.15),
            line(1, 11, "4.00", 1, None),
            line(2, 10, "12.50", 2, 0.0333333),
            line(2, 12, "7.00", 5, 0.0),
            line(9, 10, "1.00", 1, 0.0),
        ],
        [header(1, "ABCDE", day(0)), header(5, "ABCDE", None)],
    ),
    (
        [
            line(1, 10, "12.50", 3, 0.15),
            line(1, 13, "2.05", 7, 0.05),
            line(5, 10, "3.00", 1, 0.0),
            line(3, 10, "0.99", None, 0.0),
        ],
        [header(2, "FGHIJ", day(3)), header(3, "abcde", day(3))],
    ),
    ([line(2, 10, "12.50", 1, 0.125)], []),
]
PRODUCTS = [
    {"product_id": 10, "product_name": "p10", "supplier_id": 100, "category_id": 1, "discontinued": False},
    {"product_id": 11, "product_name": "p11", "supplier_id": None, "category_id": 1, "discontinued": False},
    {"product_id": 13, "product_name": "p13", "supplier_id": 100, "category_id": 1, "discontinued": True},
]
CUSTOMERS = [{"customer_id": "ABCDE", "company_name": "A"}, {"customer_id": "FGHIJ", "company_name": "F"}]


def all_lines():
    return [ln for lines, _ in DELIVERIES for ln in lines]


def dated():
    """Every line with its header's date and customer, for headers with a date."""
    heads = {h["order_id"]: h for _, hs in DELIVERIES for h in hs if h["order_date"] is not None}
    return [(ln, heads[ln["order_id"]]) for ln in all_lines() if ln["order_id"] in heads]


def _sum(values):
    vals = [v for v in values if v is not None]
    return sum(vals) if vals else None


def run_deliveries(spark, tmp_path, run):
    lines_dir, headers_dir = str(tmp_path / "lines"), str(tmp_path / "headers")
    root = f"{shared_dir(spark)}/test-stream-{uuid.uuid4().hex[:8]}"
    out = None
    for lines, heads in DELIVERIES:
        frame(spark, "order_details", lines).coalesce(1).write.mode("append").parquet(lines_dir)
        frame(spark, "order_headers", heads).coalesce(1).write.mode("append").parquet(headers_dir)
        out = run(lines_dir, headers_dir, root)
    again = run(lines_dir, headers_dir, root)
    return Counter(tuple(r) for r in out.collect()), Counter(tuple(r) for r in again.collect())


@pytest.fixture
def stateful(monkeypatch):
    """Operators of the streams run so far that keep rows in state stores, which grow with every line."""
    found = []
    run = loads.run_to_end

    def watched(query):
        run(query)
        found.extend(s for p in query.recentProgress for s in p["stateOperators"])

    monkeypatch.setattr(loads, "run_to_end", watched)
    return found


def test_snapshot_keeps_every_row_once(spark, tmp_path):
    got, again = run_deliveries(spark, tmp_path, lambda ld, hd, root: refresh.refresh_snapshot(spark, ld, root))
    want = Counter(tuple(ln.values()) for ln in all_lines())
    assert got == want
    assert again == want


def test_daily_product_sales(spark, tmp_path, stateful):
    products = frame(spark, "products", PRODUCTS)
    got, again = run_deliveries(
        spark, tmp_path, lambda ld, hd, root: refresh.refresh_product_sales(spark, ld, hd, products, root)
    )
    known = {p["product_id"] for p in PRODUCTS}
    groups = defaultdict(list)
    for ln, h in dated():
        if ln["product_id"] in known:
            groups[(h["order_date"], ln["product_id"])].append(ln)
    want = Counter(
        (d, p, _sum(ln["quantity"] for ln in g), cents(_sum(net(ln) for ln in g))) for (d, p), g in groups.items()
    )
    assert got == want
    assert again == want
    assert not stateful


LOG_SCHEMA = StructType().add("day", IntegerType()).add("item", IntegerType()).add("n", LongType())
LOG_KEYS = ["day", "item"]


def logged_rows(spark, path):
    return Counter(tuple(r) for r in change_log.latest(spark, path, LOG_SCHEMA, LOG_KEYS).collect())


def log_batch(spark, path, rows, batch_id, **options):
    change_log.append(spark.createDataFrame(rows, LOG_SCHEMA), batch_id, path, LOG_SCHEMA, LOG_KEYS, **options)


def test_stopped_batch_is_replayed_without_loss(spark, tmp_path):
    """A batch that stopped after writing some of its rows is written again as a whole."""
    path = str(tmp_path / "log")
    assert not logged_rows(spark, path)
    log_batch(spark, path, [(1, 10, 5), (1, 11, 7), (1, None, 2)], 0)
    changed = [(1, 10, None), (1, None, 3), (2, 10, 1)]
    log_batch(spark, path, changed[:1], 1)
    log_batch(spark, path, changed, 1)
    assert logged_rows(spark, path) == Counter([(1, 11, 7), *changed])


def test_compaction_keeps_the_latest_rows_and_bounds_what_is_read(spark, tmp_path):
    path = str(tmp_path / "log")
    want = {}
    for batch in range(8):
        rows = [(1, 10, batch), (batch, None, batch), (2, 11, None if batch % 2 else batch)]
        log_batch(spark, path, rows, batch, compact_after=3)
        want.update({r[:2]: r for r in rows})
        assert logged_rows(spark, path) == Counter(want.values())
    files = change_log.latest(spark, path, LOG_SCHEMA, LOG_KEYS).inputFiles()
    folders = {f.split("/")[-2].rsplit("-", 1)[0] if "/rows-" in f else f.split("/")[-2] for f in files}
    assert folders == {"rows-6", "changes-6"}


@pytest.mark.parametrize("stop_at", ["rows-", "versions", "changes-2"])
def test_stop_during_compaction_loses_nothing(spark, tmp_path, monkeypatch, stop_at):
    """The load stops before or after each of the compaction's writes, then runs the batch again."""
    path = str(tmp_path / "log")
    log_batch(spark, path, [(1, 10, 1), (1, 11, 1)], 0, compact_after=2)
    log_batch(spark, path, [(1, 11, 2)], 1, compact_after=2)
    before = Counter([(1, 10, 1), (1, 11, 2)])
    write = DataFrameWriter.parquet

    def stopping(writer, target, *args, **options):
        if target.startswith(f"{path}/{stop_at}"):
            raise InterruptedError(target)
        write(writer, target, *args, **options)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", stopping)
        with pytest.raises(InterruptedError):
            log_batch(spark, path, [(1, 10, 3)], 2, compact_after=2)
    assert logged_rows(spark, path) == before
    log_batch(spark, path, [(1, 10, 3)], 2, compact_after=2)
    assert logged_rows(spark, path) == Counter([(1, 10, 3), (1, 11, 2)])


def test_daily_customer_sales(spark, tmp_path, stateful):
    customers = frame(spark, "customers", CUSTOMERS)
    got, again = run_deliveries(
        spark, tmp_path, lambda ld, hd, root: refresh.refresh_customer_sales(spark, ld, hd, customers, root)
    )
    known = {c["customer_id"] for c in CUSTOMERS}
    groups = defaultdict(list)
    for ln, h in dated():
        if h["customer_id"] in known:
            groups[(h["order_date"], h["customer_id"])].append(ln)
    want = Counter(
        (
            d,
            c,
            cents(_sum(net(ln) for ln in g)),
            _sum(ln["quantity"] for ln in g),
            len({ln["order_id"] for ln in g}),
        )
        for (d, c), g in groups.items()
    )
    assert got == want
    assert again == want
    assert not stateful


def test_daily_supplier_purchases(spark, tmp_path, stateful):
    products = frame(spark, "products", PRODUCTS)
    got, again = run_deliveries(
        spark, tmp_path, lambda ld, hd, root: refresh.refresh_supplier_purchases(spark, ld, hd, products, root)
    )
    supplier = {p["product_id"]: p["supplier_id"] for p in PRODUCTS}
    groups = defaultdict(list)
    for ln, h in dated():
        if ln["product_id"] in supplier:
            groups[(h["order_date"], supplier[ln["product_id"]])].append(ln)
    want = Counter(
        (d, s, cents(_sum(net(ln) for ln in g)), len({ln["product_id"] for ln in g})) for (d, s), g in groups.items()
    )
    assert got == want
    assert again == want
    assert not stateful


@pytest.mark.parametrize("name", ["fact_sales"])
def test_sales_fact_stream(spark, tmp_path, stateful, name):
    dims = {
        "customers": frame(spark, "customers", CUSTOMERS),
        "products": frame(spark, "products", PRODUCTS),
        "employees": frame(spark, "employees", [{"employee_id": 1, "last_name": "L", "first_name": "F"}]),
        "shippers": frame(spark, "shippers", [{"shipper_id": 1, "company_name": "S"}]),
        "categories": frame(spark, "categories", [{"category_id": 1, "category_name": "C"}]),
        "suppliers": frame(spark, "suppliers", [{"supplier_id": 100, "company_name": "U"}]),
    }
    got, again = run_deliveries(spark, tmp_path, lambda ld, hd, root: refresh.refresh_fact_sales(spark, ld, hd, dims, root))
    prod = {p["product_id"]: p for p in PRODUCTS}
    want = Counter()
    for ln, h in dated():
        p = prod.get(ln["product_id"])
        if h["customer_id"] not in {"ABCDE", "FGHIJ"} or p is None or p["supplier_id"] != 100:
            continue
        n = net(ln)
        want[
            (
                h["order_date"], h["customer_id"], ln["product_id"], 1, 1, 1, 100, ln["quantity"], ln["unit_price"],
                ln["discount"], cents(n), cents(None if n is None else n * 10 / 100),
            )
        ] += 1
    assert got == want
    assert again == want
    assert not stateful


def test_sums_grow_by_each_batch_and_empty_batches_store_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "log")
    batches = [[(1, 10, 5), (1, 10, 1), (1, None, None)], [(1, 10, 2), (1, None, 4), (2, 11, None)], [(1, 10, None)]]
    for i, rows in enumerate(batches):
        # the second time stands for a batch that runs again after a stop
        for _ in range(2):
            change_log.add(spark.createDataFrame(rows, LOG_SCHEMA), i, path, LOG_SCHEMA, LOG_KEYS)
    want = Counter([(1, 10, 8), (1, None, 4), (2, 11, None)])
    assert logged_rows(spark, path) == want

    def touched(*args, **options):
        raise AssertionError("a batch without rows read or wrote stored sums")

    with monkeypatch.context() as patch:
        patch.setattr(change_log, "_newest", touched)
        change_log.add(spark.createDataFrame([], LOG_SCHEMA), 3, path, LOG_SCHEMA, LOG_KEYS)
    assert logged_rows(spark, path) == want


def stored_after(spark, tmp_path, run, name):
    """Files of the stored sums after a matched delivery, and after one whose lines wait for their header."""
    lines_dir, headers_dir = str(tmp_path / "lines"), str(tmp_path / "headers")
    root = tmp_path / "load"
    found = []
    for lines, heads in [DELIVERIES[0], ([line(77, 10, "1.00", 1, 0.0)], [])]:
        frame(spark, "order_details", lines).coalesce(1).write.mode("append").parquet(lines_dir)
        frame(spark, "order_headers", heads).coalesce(1).write.mode("append").parquet(headers_dir)
        run(lines_dir, headers_dir, str(root))
        found.append(sorted((root / name / "table").rglob("*.parquet")))
    return found


def test_lines_without_header_leave_product_totals_alone(spark, tmp_path):
    products = frame(spark, "products", PRODUCTS)
    before, after = stored_after(
        spark, tmp_path, lambda ld, hd, root: refresh.refresh_product_sales(spark, ld, hd, products, root), "product_totals"
    )
    assert before
    assert after == before


def test_lines_without_header_leave_order_totals_alone(spark, tmp_path):
    customers = frame(spark, "customers", CUSTOMERS)
    before, after = stored_after(
        spark, tmp_path, lambda ld, hd, root: refresh.refresh_customer_sales(spark, ld, hd, customers, root), "order_totals"
    )
    assert before
    assert after == before


def test_lines_without_header_leave_supplier_totals_alone(spark, tmp_path):
    products = frame(spark, "products", PRODUCTS)
    before, after = stored_after(
        spark, tmp_path, lambda ld, hd, root: refresh.refresh_supplier_purchases(spark, ld, hd, products, root), "product_totals"
    )
    assert before
    assert after == before
