-- Product dimension, discontinued products included.
SELECT CAST(product_id AS INTEGER) AS product_id, left(product_name, 40) AS product_name,
       CAST(supplier_id AS INTEGER) AS supplier_id, CAST(category_id AS INTEGER) AS category_id,
       left(quantity_per_unit, 20) AS quantity_per_unit, unit_price, units_in_stock
FROM products
