-- Every day from the first to the last order date.
SELECT CAST(d AS DATE) AS date
FROM (SELECT min(order_date) AS lo, max(order_date) AS hi FROM order_headers) b,
     generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS t(d)
