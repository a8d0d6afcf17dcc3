-- Per month and employee, the way from list price to revenue of the lines that the sales fact holds.
WITH l AS (
  SELECT h.order_date, h.employee_id, d.quantity * p.unit_price AS listed, d.quantity * d.unit_price AS asked,
         d.quantity * d.unit_price * (1 - (CASE WHEN d.discount IS NULL THEN NULL WHEN d.discount = 0 THEN CAST(0 AS DECIMAL(13,12)) ELSE CAST(round(CAST(d.discount AS DOUBLE), CAST(5 - floor(log10(abs(CAST(d.discount AS DOUBLE)))) AS INTEGER)) AS DECIMAL(13,12)) END)) AS net
  FROM order_details d JOIN order_headers h ON d.order_id = h.order_id JOIN products p ON d.product_id = p.product_id
  WHERE h.order_date IS NOT NULL AND h.customer_id IN (SELECT customer_id FROM customers)
    AND h.employee_id IN (SELECT employee_id FROM employees) AND h.ship_via IN (SELECT shipper_id FROM shippers)
    AND p.category_id IN (SELECT category_id FROM categories) AND p.supplier_id IN (SELECT supplier_id FROM suppliers)
),
m AS (
  SELECT year(order_date) AS year, month(order_date) AS month, employee_id, count(*) AS n_lines,
         count(*) FILTER (listed IS NULL OR net IS NULL) AS n_unpriced,
         sum(listed) FILTER (net IS NOT NULL) AS list_amount,
         sum(asked) FILTER (listed IS NOT NULL AND net IS NOT NULL) AS asked_amount,
         round(sum(net) FILTER (listed IS NOT NULL), 2) AS net_amount
  FROM l GROUP BY 1, 2, 3
)
SELECT year, month, CAST(employee_id AS INTEGER) AS employee_id, n_lines, n_unpriced,
       CAST(list_amount AS DECIMAL(20,2)) AS list_amount, CAST(list_amount - asked_amount AS DECIMAL(20,2)) AS price_cut,
       CAST(asked_amount - net_amount AS DECIMAL(20,2)) AS discount_amount, CAST(net_amount AS DECIMAL(20,2)) AS net_amount
FROM m
