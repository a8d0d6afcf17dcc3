-- Orders since 2025 whose header or lines differ between the source and the load logs.
WITH o AS (SELECT order_id, max(order_date) AS order_date FROM order_headers GROUP BY 1 HAVING max(order_date) >= '2025-01-01'),
c AS (
  SELECT order_id, product_id, unit_price, quantity, discount, count(*) FILTER (side = 1) AS a, count(*) FILTER (side = 2) AS b
  FROM (
    SELECT order_id, product_id, unit_price, quantity, discount, 1 AS side FROM order_details
    UNION ALL SELECT order_id, product_id, unit_price, quantity, discount, 2 FROM line_loads
  ) GROUP BY 1, 2, 3, 4, 5
),
l AS (
  SELECT order_id, sum(a) AS source_lines, sum(b) AS loaded_lines, sum(greatest(a - b, 0)) AS missing_lines,
         sum(greatest(b - a, 0)) AS surplus_lines,
         round(sum(CAST(a - b AS INTEGER) * quantity * unit_price * (1 - (CASE WHEN discount IS NULL THEN NULL WHEN discount = 0 THEN CAST(0 AS DECIMAL(13,12)) ELSE CAST(round(CAST(discount AS DOUBLE), CAST(5 - floor(log10(abs(CAST(discount AS DOUBLE)))) AS INTEGER)) AS DECIMAL(13,12)) END))) FILTER (a > b), 2) AS amount
  FROM c GROUP BY 1
)
SELECT o.order_id, o.order_date, o.order_id IN (SELECT order_id FROM header_loads WHERE order_id IS NOT NULL) AS header_loaded,
       CAST(coalesce(source_lines, 0) AS BIGINT) AS source_lines, CAST(coalesce(loaded_lines, 0) AS BIGINT) AS loaded_lines,
       CAST(coalesce(missing_lines, 0) AS BIGINT) AS missing_lines, CAST(coalesce(surplus_lines, 0) AS BIGINT) AS surplus_lines,
       CAST(amount AS DECIMAL(20,2)) AS missing_amount
FROM o LEFT JOIN l ON l.order_id = o.order_id
WHERE NOT header_loaded OR missing_lines > 0 OR surplus_lines > 0
