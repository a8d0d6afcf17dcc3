-- Versions of each customer's delivery address, with the days from and to which they held.
WITH d AS (
  SELECT customer_id, order_date, count(*) OVER day AS n,
         [ship_address, ship_city, ship_region, ship_postal_code, ship_country] AS address
  FROM order_headers WHERE order_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM customers)
  WINDOW day AS (PARTITION BY customer_id, order_date)
  QUALIFY row_number() OVER (
    PARTITION BY customer_id, order_date
    ORDER BY order_id DESC NULLS LAST, ship_address DESC NULLS LAST, ship_city DESC NULLS LAST,
             ship_region DESC NULLS LAST, ship_postal_code DESC NULLS LAST, ship_country DESC NULLS LAST
  ) = 1
),
m AS (
  SELECT *, CAST(address IS DISTINCT FROM lag(address) OVER (PARTITION BY customer_id ORDER BY order_date) AS INTEGER) AS moved
  FROM d
),
v AS (SELECT *, CAST(sum(moved) OVER (PARTITION BY customer_id ORDER BY order_date) AS INTEGER) AS version FROM m),
g AS (
  SELECT customer_id, version, any_value(address) AS address, min(order_date) AS valid_from, CAST(sum(n) AS BIGINT) AS n_orders
  FROM v GROUP BY 1, 2
)
SELECT customer_id, version, address[1] AS ship_address, address[2] AS ship_city, address[3] AS ship_region,
       address[4] AS ship_postal_code, address[5] AS ship_country, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version) - 1 AS valid_to, n_orders
FROM g
