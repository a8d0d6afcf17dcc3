-- Groups of the daily facts before and after the loads from July 2026 on, by what changed.
WITH o_l AS (
  SELECT h.order_date, h.customer_id, d.order_id, d.product_id, p.product_id AS known_product, p.supplier_id, d.quantity, d.quantity * d.unit_price * (1 - (CASE WHEN d.discount IS NULL THEN NULL WHEN d.discount = 0 THEN CAST(0 AS DECIMAL(13,12)) ELSE CAST(round(CAST(d.discount AS DOUBLE), CAST(5 - floor(log10(abs(CAST(d.discount AS DOUBLE)))) AS INTEGER)) AS DECIMAL(13,12)) END)) AS net
  FROM line_loads d JOIN order_headers h ON d.order_id = h.order_id LEFT JOIN products p ON d.product_id = p.product_id
  WHERE d.loaded_at < TIMESTAMP '2026-07-01 00:00:00' AND h.order_date IS NOT NULL AND h.order_id IN (SELECT order_id FROM header_loads WHERE loaded_at < TIMESTAMP '2026-07-01 00:00:00')
),
o AS (
  SELECT 'fact_supplier_purchases' AS fact_name, order_date, CAST(supplier_id AS VARCHAR) AS k, round(sum(net), 2) AS amount,
         count(DISTINCT product_id) AS a, NULL AS b
  FROM o_l WHERE known_product IS NOT NULL GROUP BY order_date, supplier_id
  UNION ALL
  SELECT 'fact_product_sales', order_date, CAST(product_id AS VARCHAR), round(sum(net), 2), sum(quantity), NULL
  FROM o_l WHERE known_product IS NOT NULL GROUP BY order_date, product_id
  UNION ALL
  SELECT 'fact_customer_sales', order_date, customer_id, round(sum(net), 2), sum(quantity), count(DISTINCT order_id)
  FROM o_l WHERE customer_id IN (SELECT customer_id FROM customers) GROUP BY order_date, customer_id
),
n_l AS (
  SELECT h.order_date, h.customer_id, d.order_id, d.product_id, p.product_id AS known_product, p.supplier_id, d.quantity, d.quantity * d.unit_price * (1 - (CASE WHEN d.discount IS NULL THEN NULL WHEN d.discount = 0 THEN CAST(0 AS DECIMAL(13,12)) ELSE CAST(round(CAST(d.discount AS DOUBLE), CAST(5 - floor(log10(abs(CAST(d.discount AS DOUBLE)))) AS INTEGER)) AS DECIMAL(13,12)) END)) AS net
  FROM line_loads d JOIN order_headers h ON d.order_id = h.order_id LEFT JOIN products p ON d.product_id = p.product_id
  WHERE d.loaded_at IS NOT NULL AND h.order_date IS NOT NULL AND h.order_id IN (SELECT order_id FROM header_loads WHERE loaded_at IS NOT NULL)
),
n AS (
  SELECT 'fact_supplier_purchases' AS fact_name, order_date, CAST(supplier_id AS VARCHAR) AS k, round(sum(net), 2) AS amount,
         count(DISTINCT product_id) AS a, NULL AS b
  FROM n_l WHERE known_product IS NOT NULL GROUP BY order_date, supplier_id
  UNION ALL
  SELECT 'fact_product_sales', order_date, CAST(product_id AS VARCHAR), round(sum(net), 2), sum(quantity), NULL
  FROM n_l WHERE known_product IS NOT NULL GROUP BY order_date, product_id
  UNION ALL
  SELECT 'fact_customer_sales', order_date, customer_id, round(sum(net), 2), sum(quantity), count(DISTINCT order_id)
  FROM n_l WHERE customer_id IN (SELECT customer_id FROM customers) GROUP BY order_date, customer_id
)
SELECT n.fact_name,
       CASE WHEN o.fact_name IS NULL THEN 'inserted'
            WHEN o.amount IS NOT DISTINCT FROM n.amount AND o.a IS NOT DISTINCT FROM n.a AND o.b IS NOT DISTINCT FROM n.b
            THEN 'unchanged' ELSE 'updated' END AS change,
       count(*) AS n_rows, CAST(sum(o.amount) AS DECIMAL(20,2)) AS amount_before, CAST(sum(n.amount) AS DECIMAL(20,2)) AS amount_after
FROM n LEFT JOIN o ON o.fact_name = n.fact_name AND o.order_date = n.order_date AND o.k IS NOT DISTINCT FROM n.k
GROUP BY 1, 2
