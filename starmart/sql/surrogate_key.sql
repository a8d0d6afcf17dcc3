-- Dense keys 1..n over the order headers in order-id order.
SELECT CAST(row_number() OVER (ORDER BY order_id) AS INTEGER) AS row_key, order_id FROM order_headers
