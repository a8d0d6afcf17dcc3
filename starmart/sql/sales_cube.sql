-- Sales by year, category and customer country with all subtotals, from the line-level sales.
WITH f AS (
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
)
SELECT concat_ws(',', CASE WHEN grouping(y) = 0 THEN 'year' END, CASE WHEN grouping(category_id) = 0 THEN 'category_id' END,
                 CASE WHEN grouping(country) = 0 THEN 'country' END) AS grouped_by,
       y AS year, category_id, country, CAST(sum(amount) AS DECIMAL(20,2)) AS amount,
       CAST(sum(quantity) AS BIGINT) AS quantity, count(DISTINCT customer_id) AS n_customers, count(*) AS n_lines
FROM (SELECT f.*, year(order_date) AS y, c.country FROM f JOIN customers c ON f.customer_id = c.customer_id)
GROUP BY CUBE (y, category_id, country)
