-- Yearly supplier revenue per supplier country, from the daily supplier fact.
WITH l AS (
  SELECT h.order_date, p.supplier_id, d.product_id, d.quantity * d.unit_price * (1 - (CASE WHEN d.discount IS NULL THEN NULL WHEN d.discount = 0 THEN CAST(0 AS DECIMAL(13,12)) ELSE CAST(round(CAST(d.discount AS DOUBLE), CAST(5 - floor(log10(abs(CAST(d.discount AS DOUBLE)))) AS INTEGER)) AS DECIMAL(13,12)) END)) AS net
  FROM order_details d JOIN order_headers h ON d.order_id = h.order_id
  JOIN products p ON d.product_id = p.product_id
  WHERE h.order_date IS NOT NULL AND p.supplier_id IS NOT NULL
),
f AS (
  SELECT order_date, supplier_id, CAST(round(sum(net), 2) AS DECIMAL(10,2)) AS amount
  FROM l GROUP BY order_date, supplier_id
)
SELECT CAST(year(f.order_date) AS INTEGER) AS year, left(s.country, 15) AS country,
       CAST(sum(f.amount) AS DECIMAL(20,2)) AS amount, count(DISTINCT f.supplier_id) AS n_suppliers,
       count(*) AS supplier_days
FROM f JOIN suppliers s ON f.supplier_id = s.supplier_id
GROUP BY 1, 2
