-- Lifetime revenue, quantity, orders and active period per customer, from the daily customer fact.
WITH l AS (
  SELECT h.order_date, h.customer_id, d.order_id, d.quantity, d.quantity * d.unit_price * (1 - (CASE WHEN d.discount IS NULL THEN NULL WHEN d.discount = 0 THEN CAST(0 AS DECIMAL(13,12)) ELSE CAST(round(CAST(d.discount AS DOUBLE), CAST(5 - floor(log10(abs(CAST(d.discount AS DOUBLE)))) AS INTEGER)) AS DECIMAL(13,12)) END)) AS net
  FROM order_details d JOIN order_headers h ON d.order_id = h.order_id
  WHERE h.order_date IS NOT NULL AND h.customer_id IN (SELECT customer_id FROM customers)
),
f AS (
  SELECT order_date, customer_id, CAST(round(sum(net), 2) AS DECIMAL(10,2)) AS amount,
         sum(quantity) AS quantity, count(DISTINCT order_id) AS transactions
  FROM l GROUP BY order_date, customer_id
)
SELECT f.customer_id, left(c.company_name, 40) AS company_name, min(f.order_date) AS first_date,
       max(f.order_date) AS last_date, count(*) AS active_days, CAST(sum(f.amount) AS DECIMAL(20,2)) AS amount,
       CAST(sum(f.quantity) AS BIGINT) AS quantity, CAST(sum(f.transactions) AS BIGINT) AS transactions
FROM f JOIN customers c ON f.customer_id = c.customer_id
GROUP BY f.customer_id, c.company_name
