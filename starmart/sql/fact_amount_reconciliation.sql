-- Daily revenue of the four facts side by side, and the exact total of lines with a known product.
WITH l AS (
  SELECT h.order_date, h.customer_id, h.employee_id, h.ship_via, d.product_id, d.quantity * d.unit_price * (1 - (CASE WHEN d.discount IS NULL THEN NULL WHEN d.discount = 0 THEN CAST(0 AS DECIMAL(13,12)) ELSE CAST(round(CAST(d.discount AS DOUBLE), CAST(5 - floor(log10(abs(CAST(d.discount AS DOUBLE)))) AS INTEGER)) AS DECIMAL(13,12)) END)) AS net
  FROM order_details d JOIN order_headers h ON d.order_id = h.order_id
  WHERE h.order_date IS NOT NULL
),
by_supplier AS (
  SELECT order_date, round(sum(net), 2) AS amount
  FROM l JOIN products p ON l.product_id = p.product_id GROUP BY order_date, p.supplier_id
),
by_product AS (
  SELECT order_date, sum(net) AS exact FROM l
  WHERE product_id IN (SELECT product_id FROM products) GROUP BY order_date, product_id
),
by_customer AS (
  SELECT order_date, round(sum(net), 2) AS amount FROM l
  WHERE customer_id IN (SELECT customer_id FROM customers) GROUP BY order_date, customer_id
),
sales AS (
  SELECT order_date, round(net, 2) AS amount FROM l JOIN products p ON l.product_id = p.product_id
  WHERE customer_id IN (SELECT customer_id FROM customers)
    AND employee_id IN (SELECT employee_id FROM employees)
    AND ship_via IN (SELECT shipper_id FROM shippers)
    AND p.category_id IN (SELECT category_id FROM categories)
    AND p.supplier_id IN (SELECT supplier_id FROM suppliers)
),
amounts AS (
  SELECT order_date, amount AS s, NULL AS p, NULL AS c, NULL AS f, NULL AS u FROM by_supplier
  UNION ALL SELECT order_date, NULL, round(exact, 2), NULL, NULL, exact FROM by_product
  UNION ALL SELECT order_date, NULL, NULL, amount, NULL, NULL FROM by_customer
  UNION ALL SELECT order_date, NULL, NULL, NULL, amount, NULL FROM sales
)
SELECT order_date AS date, CAST(sum(s) AS DECIMAL(38,2)) AS supplier_amount, CAST(sum(p) AS DECIMAL(38,2)) AS product_amount,
       CAST(sum(c) AS DECIMAL(38,2)) AS customer_amount, CAST(sum(f) AS DECIMAL(38,2)) AS line_amount,
       CAST(round(sum(u), 2) AS DECIMAL(38,2)) AS unrounded_amount
FROM amounts GROUP BY order_date
