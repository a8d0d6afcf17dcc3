-- Customers active per month since the month of their first purchase, from the daily customer sales.
WITH l AS (
  SELECT h.order_date, h.customer_id, d.quantity * d.unit_price * (1 - (CASE WHEN d.discount IS NULL THEN NULL WHEN d.discount = 0 THEN CAST(0 AS DECIMAL(13,12)) ELSE CAST(round(CAST(d.discount AS DOUBLE), CAST(5 - floor(log10(abs(CAST(d.discount AS DOUBLE)))) AS INTEGER)) AS DECIMAL(13,12)) END)) AS net
  FROM order_details d JOIN order_headers h ON d.order_id = h.order_id
  WHERE h.order_date IS NOT NULL AND h.customer_id IN (SELECT customer_id FROM customers)
),
f AS (SELECT order_date, customer_id, round(sum(net), 2) AS amount FROM l GROUP BY 1, 2),
c AS (SELECT customer_id, date_trunc('month', min(order_date)) AS cohort FROM f GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS n FROM c GROUP BY 1)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, f.order_date) AS INTEGER) AS months_since,
       count(DISTINCT f.customer_id) AS n_customers, n AS cohort_size, count(DISTINCT f.customer_id) / n AS retention,
       CAST(sum(f.amount) AS DECIMAL(20,2)) AS amount
FROM f JOIN c ON f.customer_id = c.customer_id JOIN sizes USING (cohort)
GROUP BY cohort, months_since, n
