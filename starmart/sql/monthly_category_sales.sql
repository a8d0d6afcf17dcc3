-- Monthly revenue, tax, quantity and lines per category, from the sales fact rows.
WITH fs AS (SELECT h.order_date, h.customer_id, d.product_id, h.employee_id, p.category_id, h.ship_via AS shipper_id, p.supplier_id, d.quantity AS quantity_sold, CAST(round(d.quantity * d.unit_price * (1 - (CASE WHEN d.discount IS NULL THEN NULL WHEN d.discount = 0 THEN CAST(0 AS DECIMAL(13,12)) ELSE CAST(round(CAST(d.discount AS DOUBLE), CAST(5 - floor(log10(abs(CAST(d.discount AS DOUBLE)))) AS INTEGER)) AS DECIMAL(13,12)) END)), 2) AS DECIMAL(10,2)) AS total_amount, CAST(round(d.quantity * d.unit_price * (1 - (CASE WHEN d.discount IS NULL THEN NULL WHEN d.discount = 0 THEN CAST(0 AS DECIMAL(13,12)) ELSE CAST(round(CAST(d.discount AS DOUBLE), CAST(5 - floor(log10(abs(CAST(d.discount AS DOUBLE)))) AS INTEGER)) AS DECIMAL(13,12)) END)) * 0.1, 2) AS DECIMAL(10,2)) AS tax_amount
  FROM order_details d JOIN order_headers h ON d.order_id = h.order_id
  JOIN products p ON d.product_id = p.product_id
  WHERE h.order_date IS NOT NULL
    AND h.customer_id IN (SELECT customer_id FROM customers)
    AND h.employee_id IN (SELECT employee_id FROM employees)
    AND h.ship_via IN (SELECT shipper_id FROM shippers)
    AND p.category_id IN (SELECT category_id FROM categories)
    AND p.supplier_id IN (SELECT supplier_id FROM suppliers))
SELECT CAST(year(fs.order_date) AS INTEGER) AS year, CAST(month(fs.order_date) AS INTEGER) AS month,
       CAST(fs.category_id AS INTEGER) AS category_id, left(c.category_name, 15) AS category_name,
       CAST(sum(fs.total_amount) AS DECIMAL(20,2)) AS amount, CAST(sum(fs.tax_amount) AS DECIMAL(20,2)) AS tax,
       CAST(sum(fs.quantity_sold) AS BIGINT) AS quantity, count(*) AS n_lines
FROM fs JOIN categories c ON fs.category_id = c.category_id
GROUP BY 1, 2, 3, 4
