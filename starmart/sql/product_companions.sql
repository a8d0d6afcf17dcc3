-- The five products most often in the same order as each product.
WITH b AS (
  SELECT DISTINCT d.order_id, d.product_id FROM order_details d JOIN order_headers h ON d.order_id = h.order_id
  WHERE h.order_date IS NOT NULL AND d.product_id IN (SELECT product_id FROM products)
),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
pairs AS (
  SELECT x.product_id, y.product_id AS companion_id, count(*) AS n_orders
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY n_orders DESC, companion_id) AS rank FROM pairs)
SELECT r.product_id, r.rank AS companion_rank, r.companion_id, p.product_name AS companion_name, r.n_orders,
       r.n_orders / a.n AS share, (r.n_orders / a.n) / (c.n / (SELECT count(DISTINCT order_id) FROM b)) AS lift
FROM r JOIN n a ON a.product_id = r.product_id JOIN n c ON c.product_id = r.companion_id
JOIN products p ON p.product_id = r.companion_id
WHERE r.rank <= 5
