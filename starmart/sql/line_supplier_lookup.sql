-- Order lines of known products with the product's supplier.
SELECT d.order_id, d.product_id, h.order_date, d.quantity, d.unit_price, d.discount, p.supplier_id
FROM order_details d JOIN order_headers h ON d.order_id = h.order_id
JOIN products p ON d.product_id = p.product_id
