-- Each distinct float discount with its six-significant-digit decimal value.
SELECT d.discount, CASE WHEN d.discount IS NULL THEN NULL WHEN d.discount = 0 THEN CAST(0 AS DECIMAL(13,12)) ELSE CAST(round(CAST(d.discount AS DOUBLE), CAST(5 - floor(log10(abs(CAST(d.discount AS DOUBLE)))) AS INTEGER)) AS DECIMAL(13,12)) END AS discount_decimal, count(*) AS n_lines
FROM order_details d WHERE d.discount IS NOT NULL GROUP BY d.discount
