-- First and last order date over all order headers.
SELECT min(order_date) AS lo, max(order_date) AS hi FROM order_headers
