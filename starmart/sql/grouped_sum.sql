-- Per order date and known product: quantity, exact net sum and line count.
SELECT h.order_date, d.product_id, CAST(sum(d.quantity) AS BIGINT) AS quantity,
       CAST(sum(d.quantity * d.unit_price * (1 - (CASE WHEN d.discount IS NULL THEN NULL WHEN d.discount = 0 THEN CAST(0 AS DECIMAL(13,12)) ELSE CAST(round(CAST(d.discount AS DOUBLE), CAST(5 - floor(log10(abs(CAST(d.discount AS DOUBLE)))) AS INTEGER)) AS DECIMAL(13,12)) END))) AS DECIMAL(38,12)) AS net_sum,
       count(*) AS n_lines
FROM order_details d JOIN order_headers h ON d.order_id = h.order_id
WHERE h.order_date IS NOT NULL AND d.product_id IN (SELECT product_id FROM products)
GROUP BY h.order_date, d.product_id
