-- Calendar attributes of every day of the order-date span.
SELECT CAST(d AS DATE) AS date, CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year
FROM (SELECT min(order_date) AS lo, max(order_date) AS hi FROM order_headers) b,
     generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS t(d)
