-- Monthly delivery record per shipper, with the revenue of orders not yet shipped.
WITH h AS (
  SELECT *, year(order_date) AS y, month(order_date) AS m, shipped_date - order_date AS days
  FROM order_headers WHERE order_date IS NOT NULL
),
o AS (
  SELECT y, m, ship_via, round(sum(d.quantity * d.unit_price * (1 - (CASE WHEN d.discount IS NULL THEN NULL WHEN d.discount = 0 THEN CAST(0 AS DECIMAL(13,12)) ELSE CAST(round(CAST(d.discount AS DOUBLE), CAST(5 - floor(log10(abs(CAST(d.discount AS DOUBLE)))) AS INTEGER)) AS DECIMAL(13,12)) END))), 2) AS amount
  FROM order_details d JOIN h ON d.order_id = h.order_id WHERE shipped_date IS NULL GROUP BY 1, 2, 3
)
SELECT h.y AS year, h.m AS month, s.shipper_id, s.company_name, count(*) AS n_orders, count(shipped_date) AS n_shipped,
       count(*) FILTER (shipped_date > required_date) AS n_late, avg(days) AS mean_days, median(days) AS median_days,
       CAST(sum(freight) AS DECIMAL(20,2)) AS freight, CAST(any_value(o.amount) AS DECIMAL(20,2)) AS open_amount
FROM h JOIN shippers s ON h.ship_via = s.shipper_id
LEFT JOIN o ON o.y = h.y AND o.m = h.m AND o.ship_via = h.ship_via
GROUP BY 1, 2, 3, 4
