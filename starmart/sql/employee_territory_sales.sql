-- Own and team sales per employee; a team is everyone below an employee along reports_to.
WITH RECURSIVE team(lead_id, employee_id) AS (
  SELECT employee_id, employee_id FROM employees
  UNION
  SELECT t.lead_id, e.employee_id FROM team t JOIN employees e ON e.reports_to = t.employee_id
),
f AS (
  SELECT h.order_date, h.customer_id, h.employee_id, p.category_id, d.quantity, round(d.quantity * d.unit_price * (1 - (CASE WHEN d.discount IS NULL THEN NULL WHEN d.discount = 0 THEN CAST(0 AS DECIMAL(13,12)) ELSE CAST(round(CAST(d.discount AS DOUBLE), CAST(5 - floor(log10(abs(CAST(d.discount AS DOUBLE)))) AS INTEGER)) AS DECIMAL(13,12)) END)), 2) AS amount
  FROM order_details d
  JOIN order_headers h ON d.order_id = h.order_id
  JOIN products p ON d.product_id = p.product_id
  WHERE h.order_date IS NOT NULL
    AND h.customer_id IN (SELECT customer_id FROM customers)
    AND h.employee_id IN (SELECT employee_id FROM employees)
    AND h.ship_via IN (SELECT shipper_id FROM shippers)
    AND p.category_id IN (SELECT category_id FROM categories)
    AND p.supplier_id IN (SELECT supplier_id FROM suppliers)
),
own AS (SELECT employee_id, sum(amount) AS amount, sum(quantity) AS quantity, count(*) AS n FROM f GROUP BY 1)
SELECT e.employee_id, e.last_name, e.first_name, e.reports_to, count(*) AS team_size,
       CAST(sum(CASE WHEN t.employee_id = t.lead_id THEN o.amount END) AS DECIMAL(20,2)) AS own_amount,
       CAST(sum(o.amount) AS DECIMAL(20,2)) AS team_amount, CAST(sum(o.quantity) AS BIGINT) AS team_quantity,
       CAST(coalesce(sum(o.n), 0) AS BIGINT) AS team_lines
FROM employees e JOIN team t ON t.lead_id = e.employee_id LEFT JOIN own o ON o.employee_id = t.employee_id
GROUP BY 1, 2, 3, 4
