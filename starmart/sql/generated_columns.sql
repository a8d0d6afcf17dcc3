-- The sales fact's computed total and tax for every order line.
SELECT d.quantity AS quantity_sold, d.unit_price, d.discount,
       CAST(round(d.quantity * d.unit_price * (1 - (CASE WHEN d.discount IS NULL THEN NULL WHEN d.discount = 0 THEN CAST(0 AS DECIMAL(13,12)) ELSE CAST(round(CAST(d.discount AS DOUBLE), CAST(5 - floor(log10(abs(CAST(d.discount AS DOUBLE)))) AS INTEGER)) AS DECIMAL(13,12)) END)), 2) AS DECIMAL(10,2)) AS total_amount,
       CAST(round(d.quantity * d.unit_price * (1 - (CASE WHEN d.discount IS NULL THEN NULL WHEN d.discount = 0 THEN CAST(0 AS DECIMAL(13,12)) ELSE CAST(round(CAST(d.discount AS DOUBLE), CAST(5 - floor(log10(abs(CAST(d.discount AS DOUBLE)))) AS INTEGER)) AS DECIMAL(13,12)) END)) * 0.1, 2) AS DECIMAL(10,2)) AS tax_amount
FROM order_details d
