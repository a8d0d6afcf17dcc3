"""Forecasts: exact columns against SQL, and accuracy on weeks they did not learn from."""

from __future__ import annotations

from starmart import jobs
from starmart.plans import forecasts

from .builders import day, frame, header, line
from .conftest import data_dir, duck, rows, sql_rows

WEEKLY = """
WITH last AS (SELECT max(order_date) AS hi FROM order_headers),
sold AS (
  SELECT d.product_id, CAST(floor((date_diff('day', l.hi, h.order_date) + 6) / 7.0) AS INT) AS week, d.quantity
  FROM order_details d JOIN order_headers h USING (order_id) CROSS JOIN last l
  WHERE h.order_date IS NOT NULL AND d.product_id IN (SELECT product_id FROM products)
),
usual AS (
  SELECT product_id, coalesce(sum(quantity), 0) / 52.0 AS mean FROM sold WHERE week BETWEEN -63 AND -12 GROUP BY 1
)
SELECT u.product_id, CAST(l.hi + CAST(w.week * 7 - 6 AS INT) AS DATE) AS week_start,
  CASE WHEN w.week <= 0 THEN CAST(coalesce(sum(s.quantity), 0) AS BIGINT) END AS quantity, u.mean
FROM usual u CROSS JOIN range(-11, 13) w(week) CROSS JOIN last l
LEFT JOIN sold s ON s.product_id = u.product_id AND s.week = w.week
GROUP BY u.product_id, w.week, l.hi, u.mean
"""

HISTORIES = """
WITH last AS (SELECT max(order_date) AS hi FROM order_headers),
cuts AS (SELECT hi AS cut, hi AS last FROM last UNION ALL SELECT hi - 91, hi FROM last),
orders AS (SELECT * FROM order_headers WHERE customer_id IN (SELECT customer_id FROM customers))
SELECT CAST(cut AS DATE), customer_id, count(*) FILTER (order_date <= cut),
  CAST(max(order_date) FILTER (order_date <= cut) AS DATE),
  CASE WHEN cut < last THEN count(*) FILTER (order_date > cut AND order_date <= cut + 91) > 0 END
FROM orders CROSS JOIN cuts GROUP BY cut, last, customer_id HAVING count(*) FILTER (order_date <= cut) > 0
"""


def check_demand(spark, source_dir):
    got = jobs.product_demand_forecast(spark, source_dir).collect()
    want = {(r[0], r[1]): r[2:] for r in duck(source_dir).execute(WEEKLY).fetchall()}
    assert {(r["product_id"], r["week_start"]): r["quantity"] for r in got} == {k: v[0] for k, v in want.items()}
    assert len(got) == len(want) and all(r["forecast"] >= 0 for r in got)
    tested = [(r, float(want[r["product_id"], r["week_start"]][1])) for r in got if r["quantity"] is not None]
    error = sum((r["forecast"] - r["quantity"]) ** 2 for r, _ in tested)
    assert error <= 1.05 * sum((mean - r["quantity"]) ** 2 for r, mean in tested)


def test_demand_on_small_and_odd_tables(spark, small_dir, odd_dir):
    check_demand(spark, small_dir)
    check_demand(spark, odd_dir)


def test_demand_follows_lasting_changes(spark):
    """Made-up products that sell 10 a week, and from half a year ago 30."""
    weeks = range(100)
    headers = frame(spark, "order_headers", [header(w, "A", day(7 * w)) for w in weeks])
    lines = [line(w, p, "1.00", 30 if w >= 70 else 10, 0.0) for w in weeks for p in (1, 2)]
    products = frame(spark, "products", [{"product_id": p} for p in (1, 2)])
    got = forecasts.product_demand(frame(spark, "order_details", lines), headers, products).collect()
    ahead = [r["forecast"] for r in got if r["quantity"] is None]
    assert len(got) == 48 and len(ahead) == 24
    assert all(abs(f - 30) < 1 for f in ahead)


def test_demand_without_orders(spark):
    tables = [frame(spark, t, []) for t in ("order_details", "order_headers", "products")]
    assert forecasts.product_demand(*tables).collect() == []


def pair_share(scored: list[tuple[float, bool]]) -> float:
    """Share of pairs in which the customer who ordered again has the higher score; ties are half."""
    yes, no = ([s for s, again in scored if again == side] for side in (True, False))
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


def test_reorder_risk_ranks_customers(spark):
    source_dir = data_dir("sf0.01")
    got = jobs.customer_reorder_risk(spark, source_dir).cache()
    assert rows(got.drop("probability")) == sql_rows(duck(source_dir), HISTORIES)
    assert got.where("probability is null or probability not between 0 and 1").isEmpty()
    tested = [r for r in got.collect() if r["ordered_again"] is not None]
    again = [r["ordered_again"] for r in tested]
    if 0 < sum(again) < len(again):
        plain = pair_share([(r["n_orders"], r["ordered_again"]) for r in tested])
        assert pair_share([(r["probability"], r["ordered_again"]) for r in tested]) >= plain - 0.05
    assert abs(sum(r["probability"] for r in tested) - sum(again)) <= 0.15 * len(again)


def test_reorder_risk_on_odd_and_empty_tables(spark, odd_dir):
    got = jobs.customer_reorder_risk(spark, odd_dir)
    assert rows(got.drop("probability")) == sql_rows(duck(odd_dir), HISTORIES)
    none = [frame(spark, t, []) for t in ("order_headers", "customers")]
    assert forecasts.customer_reorder_risk(*none).collect() == []
