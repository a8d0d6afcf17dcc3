-- Daily revenue, quantity and orders per known customer, keys numbered by day and customer.
WITH b AS (SELECT min(order_date) AS lo FROM order_headers),
l AS (
  SELECT CAST(h.order_date - b.lo + 1 AS INTEGER) AS date_id, h.customer_id, d.order_id, d.quantity, d.quantity * d.unit_price * (1 - (CASE WHEN d.discount IS NULL THEN NULL WHEN d.discount = 0 THEN CAST(0 AS DECIMAL(13,12)) ELSE CAST(round(CAST(d.discount AS DOUBLE), CAST(5 - floor(log10(abs(CAST(d.discount AS DOUBLE)))) AS INTEGER)) AS DECIMAL(13,12)) END)) AS net
  FROM order_details d JOIN order_headers h ON d.order_id = h.order_id CROSS JOIN b
  WHERE h.order_date IS NOT NULL AND h.customer_id IN (SELECT customer_id FROM customers)
),
g AS (
  SELECT date_id, customer_id, sum(net) AS n, sum(quantity) AS q, count(DISTINCT order_id) AS t
  FROM l GROUP BY date_id, customer_id
)
SELECT CAST(row_number() OVER (ORDER BY date_id, customer_id) AS INTEGER) AS fact_customer_sales_id, date_id,
       customer_id, CAST(round(n, 2) AS DECIMAL(10,2)) AS total_amount, CAST(q AS INTEGER) AS total_quantity,
       CAST(t AS INTEGER) AS number_of_transactions
FROM g
