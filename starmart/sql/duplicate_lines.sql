-- Order lines occurring more than once with equal values in every column.
SELECT order_id, product_id, unit_price, quantity, discount, count(*) AS copies
FROM order_details
GROUP BY order_id, product_id, unit_price, quantity, discount
HAVING count(*) >= 2
