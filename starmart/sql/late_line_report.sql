-- Per load day, the order lines loaded after their order's header.
WITH t AS (SELECT order_id, min(loaded_at) AS header_at FROM header_loads GROUP BY 1),
l AS (
  SELECT d.*, t.header_at, h.order_date, d.quantity * d.unit_price * (1 - (CASE WHEN d.discount IS NULL THEN NULL WHEN d.discount = 0 THEN CAST(0 AS DECIMAL(13,12)) ELSE CAST(round(CAST(d.discount AS DOUBLE), CAST(5 - floor(log10(abs(CAST(d.discount AS DOUBLE)))) AS INTEGER)) AS DECIMAL(13,12)) END)) AS net
  FROM line_loads d JOIN t ON d.order_id = t.order_id AND d.loaded_at > t.header_at
  LEFT JOIN order_headers h ON h.order_id = d.order_id
)
SELECT CAST(loaded_at AS DATE) AS load_date, count(*) AS late_lines, count(DISTINCT order_id) AS n_orders,
       CAST(sum(quantity) AS BIGINT) AS quantity, CAST(round(sum(net), 2) AS DECIMAL(20,2)) AS net_amount,
       count(DISTINCT order_date) AS n_order_dates, min(order_date) AS first_order_date,
       max(date_sub('hour', header_at, loaded_at)) AS max_delay_hours
FROM l GROUP BY 1
