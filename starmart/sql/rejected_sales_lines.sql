-- Order lines that the sales fact drops, with the first reason, the failing value and the likely customer.
WITH j AS (
  SELECT d.*, CASE
      WHEN h.order_id IS NULL THEN 'no_order'
      WHEN h.order_date IS NULL THEN 'no_date'
      WHEN p.product_id IS NULL THEN 'no_product'
      WHEN NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = h.customer_id) THEN 'no_customer'
      WHEN NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = h.employee_id) THEN 'no_employee'
      WHEN NOT EXISTS (SELECT 1 FROM shippers s WHERE s.shipper_id = h.ship_via) THEN 'no_shipper'
      WHEN NOT EXISTS (SELECT 1 FROM categories g WHERE g.category_id = p.category_id) THEN 'no_category'
      WHEN NOT EXISTS (SELECT 1 FROM suppliers u WHERE u.supplier_id = p.supplier_id) THEN 'no_supplier'
    END AS reason, h.customer_id, h.employee_id, h.ship_via, p.category_id, p.supplier_id
  FROM order_details d LEFT JOIN order_headers h ON d.order_id = h.order_id LEFT JOIN products p ON d.product_id = p.product_id
)
SELECT j.order_id, j.product_id, j.unit_price, j.quantity, j.discount, j.reason,
       CASE j.reason WHEN 'no_order' THEN CAST(j.order_id AS VARCHAR) WHEN 'no_product' THEN CAST(j.product_id AS VARCHAR)
         WHEN 'no_customer' THEN j.customer_id WHEN 'no_employee' THEN CAST(j.employee_id AS VARCHAR)
         WHEN 'no_shipper' THEN CAST(j.ship_via AS VARCHAR) WHEN 'no_category' THEN CAST(j.category_id AS VARCHAR)
         WHEN 'no_supplier' THEN CAST(j.supplier_id AS VARCHAR) END AS bad_value,
       c.customer_id AS likely_customer_id
FROM j LEFT JOIN customers c ON j.reason = 'no_customer' AND c.customer_id = upper(trim(j.customer_id))
WHERE j.reason IS NOT NULL
