-- Per calendar day: orders taken, shipped, open and overdue at its end, and their revenue.
WITH a AS (SELECT order_id, sum(quantity * unit_price * (1 - (CASE WHEN discount IS NULL THEN NULL WHEN discount = 0 THEN CAST(0 AS DECIMAL(13,12)) ELSE CAST(round(CAST(discount AS DOUBLE), CAST(5 - floor(log10(abs(CAST(discount AS DOUBLE)))) AS INTEGER)) AS DECIMAL(13,12)) END))) AS net FROM order_details GROUP BY 1),
o AS (
  SELECT order_date, required_date, net, CASE WHEN shipped_date < order_date THEN order_date ELSE shipped_date END AS shipped
  FROM order_headers h LEFT JOIN a ON a.order_id = h.order_id WHERE order_date IS NOT NULL
),
g AS (
  SELECT order_date, required_date, shipped, count(*) AS n, sum(net) AS net FROM o GROUP BY 1, 2, 3
),
d AS (
  SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS date FROM order_headers
)
SELECT d.date, CAST(coalesce(sum(n) FILTER (order_date = d.date), 0) AS BIGINT) AS new_orders,
       CAST(coalesce(sum(n) FILTER (shipped = d.date), 0) AS BIGINT) AS shipped_orders,
       CAST(coalesce(sum(n) FILTER (shipped IS NULL OR shipped > d.date), 0) AS BIGINT) AS open_orders,
       CAST(coalesce(sum(n) FILTER ((shipped IS NULL OR shipped > d.date) AND required_date <= d.date), 0) AS BIGINT) AS overdue_orders,
       CAST(round(sum(net) FILTER (shipped IS NULL OR shipped > d.date), 2) AS DECIMAL(20,2)) AS open_amount
FROM d LEFT JOIN g ON g.order_date <= d.date GROUP BY 1
