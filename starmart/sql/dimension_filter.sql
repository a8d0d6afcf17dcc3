-- Order lines of known products, and separately of known customers.
WITH l AS (
  SELECT d.order_id, d.product_id, h.customer_id, h.order_date, d.quantity, d.unit_price, d.discount
  FROM order_details d JOIN order_headers h ON d.order_id = h.order_id
)
SELECT 'product' AS filter_name, * FROM l WHERE product_id IN (SELECT product_id FROM products)
UNION ALL
SELECT 'customer' AS filter_name, * FROM l WHERE customer_id IN (SELECT customer_id FROM customers)
