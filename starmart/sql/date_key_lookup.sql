-- Order lines with the calendar's day key in place of the order date.
SELECT d.order_id, d.product_id, d.unit_price, d.quantity, d.discount, h.customer_id, h.employee_id,
       CAST(h.order_date - b.lo + 1 AS INTEGER) AS date_id, h.ship_via
FROM order_details d JOIN order_headers h ON d.order_id = h.order_id
CROSS JOIN (SELECT min(order_date) AS lo FROM order_headers) b
WHERE h.order_date IS NOT NULL
