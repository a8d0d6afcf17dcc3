-- The ten best-selling products of each month by revenue, from the daily product fact.
WITH l AS (
  SELECT h.order_date, d.product_id, d.quantity, d.quantity * d.unit_price * (1 - (CASE WHEN d.discount IS NULL THEN NULL WHEN d.discount = 0 THEN CAST(0 AS DECIMAL(13,12)) ELSE CAST(round(CAST(d.discount AS DOUBLE), CAST(5 - floor(log10(abs(CAST(d.discount AS DOUBLE)))) AS INTEGER)) AS DECIMAL(13,12)) END)) AS net
  FROM order_details d JOIN order_headers h ON d.order_id = h.order_id
  WHERE h.order_date IS NOT NULL AND d.product_id IN (SELECT product_id FROM products)
),
f AS (
  SELECT order_date, product_id, CAST(round(sum(net), 2) AS DECIMAL(10,2)) AS sales, sum(quantity) AS quantity
  FROM l GROUP BY order_date, product_id
),
m AS (
  SELECT year(order_date) AS year, month(order_date) AS month, product_id, sum(sales) AS sales,
         sum(quantity) AS quantity
  FROM f GROUP BY 1, 2, 3
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY sales DESC, product_id) AS rank_in_month
  FROM m WHERE sales IS NOT NULL
)
SELECT CAST(r.year AS INTEGER) AS year, CAST(r.month AS INTEGER) AS month, CAST(r.rank_in_month AS INTEGER) AS rank_in_month,
       CAST(r.product_id AS INTEGER) AS product_id, left(p.product_name, 40) AS product_name,
       CAST(r.sales AS DECIMAL(20,2)) AS sales, CAST(r.quantity AS BIGINT) AS quantity
FROM r JOIN products p ON r.product_id = p.product_id
WHERE r.rank_in_month <= 10
