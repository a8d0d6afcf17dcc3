-- Order lines with their header's customer, employee, date and shipper.
SELECT d.order_id, d.product_id, d.unit_price, d.quantity, d.discount,
       h.customer_id, h.employee_id, h.order_date, h.ship_via
FROM order_details d JOIN order_headers h ON d.order_id = h.order_id
