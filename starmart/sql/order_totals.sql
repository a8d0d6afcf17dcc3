-- Per order with lines: line count, quantity, and net and tax rounded once.
WITH per AS (
  SELECT order_id, count(*) AS n_lines, CAST(sum(quantity) AS BIGINT) AS quantity, sum(quantity * unit_price * (1 - (CASE WHEN discount IS NULL THEN NULL WHEN discount = 0 THEN CAST(0 AS DECIMAL(13,12)) ELSE CAST(round(CAST(discount AS DOUBLE), CAST(5 - floor(log10(abs(CAST(discount AS DOUBLE)))) AS INTEGER)) AS DECIMAL(13,12)) END))) AS net
  FROM order_details GROUP BY order_id
)
SELECT per.order_id, h.order_date, h.customer_id, per.n_lines, per.quantity,
       CAST(round(per.net, 2) AS DECIMAL(20,2)) AS net_amount,
       CAST(round(per.net * 0.1, 2) AS DECIMAL(20,2)) AS tax_amount
FROM per JOIN order_headers h ON per.order_id = h.order_id
