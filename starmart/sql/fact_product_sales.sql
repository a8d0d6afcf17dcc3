-- Daily quantity and revenue per known product, keys numbered by day and product.
WITH b AS (SELECT min(order_date) AS lo FROM order_headers),
l AS (
  SELECT CAST(h.order_date - b.lo + 1 AS INTEGER) AS date_id, d.product_id, d.quantity, d.quantity * d.unit_price * (1 - (CASE WHEN d.discount IS NULL THEN NULL WHEN d.discount = 0 THEN CAST(0 AS DECIMAL(13,12)) ELSE CAST(round(CAST(d.discount AS DOUBLE), CAST(5 - floor(log10(abs(CAST(d.discount AS DOUBLE)))) AS INTEGER)) AS DECIMAL(13,12)) END)) AS net
  FROM order_details d JOIN order_headers h ON d.order_id = h.order_id CROSS JOIN b
  WHERE h.order_date IS NOT NULL AND d.product_id IN (SELECT product_id FROM products)
),
g AS (SELECT date_id, product_id, sum(quantity) AS q, sum(net) AS n FROM l GROUP BY date_id, product_id)
SELECT CAST(row_number() OVER (ORDER BY date_id, product_id) AS INTEGER) AS fact_sales_id, date_id,
       CAST(product_id AS INTEGER) AS product_id, CAST(q AS INTEGER) AS quantity_sold,
       CAST(round(n, 2) AS DECIMAL(10,2)) AS total_sales
FROM g
