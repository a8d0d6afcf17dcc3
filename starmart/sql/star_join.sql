-- Order lines whose customer, product, employee and shipper all exist.
SELECT d.order_id, h.order_date, h.customer_id, d.product_id, h.employee_id, h.ship_via AS shipper_id,
       p.category_id, p.supplier_id, d.quantity, d.unit_price, d.discount
FROM order_details d JOIN order_headers h ON d.order_id = h.order_id
JOIN products p ON d.product_id = p.product_id
WHERE h.customer_id IN (SELECT customer_id FROM customers)
  AND h.employee_id IN (SELECT employee_id FROM employees)
  AND h.ship_via IN (SELECT shipper_id FROM shippers)
