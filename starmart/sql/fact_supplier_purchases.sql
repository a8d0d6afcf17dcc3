-- Daily revenue and distinct products per product supplier, keys numbered by day and supplier.
WITH b AS (SELECT min(order_date) AS lo FROM order_headers),
l AS (
  SELECT CAST(h.order_date - b.lo + 1 AS INTEGER) AS date_id, p.supplier_id, d.product_id, d.quantity * d.unit_price * (1 - (CASE WHEN d.discount IS NULL THEN NULL WHEN d.discount = 0 THEN CAST(0 AS DECIMAL(13,12)) ELSE CAST(round(CAST(d.discount AS DOUBLE), CAST(5 - floor(log10(abs(CAST(d.discount AS DOUBLE)))) AS INTEGER)) AS DECIMAL(13,12)) END)) AS net
  FROM order_details d JOIN order_headers h ON d.order_id = h.order_id
  JOIN products p ON d.product_id = p.product_id CROSS JOIN b
  WHERE h.order_date IS NOT NULL
),
g AS (
  SELECT date_id, supplier_id, sum(net) AS n, count(DISTINCT product_id) AS np
  FROM l GROUP BY date_id, supplier_id
)
SELECT CAST(row_number() OVER (ORDER BY date_id, supplier_id NULLS LAST) AS INTEGER) AS purchase_id, date_id,
       CAST(supplier_id AS INTEGER) AS supplier_id, CAST(round(n, 2) AS DECIMAL(10,2)) AS total_purchase_amount,
       CAST(np AS INTEGER) AS number_of_products
FROM g
