-- Products at or below their reorder level, with their supplier and how many to order.
WITH hi AS (SELECT max(order_date) AS hi FROM order_headers),
s AS (
  SELECT product_id, sum(quantity) AS sold
  FROM order_details d JOIN order_headers h ON d.order_id = h.order_id, hi
  WHERE order_date BETWEEN hi - 27 AND hi GROUP BY 1
),
p AS (
  SELECT *, CAST(coalesce(units_in_stock, 0) AS BIGINT) + coalesce(units_on_order, 0) AS available,
         coalesce(reorder_level, 0) AS reorder
  FROM products WHERE NOT discontinued
)
SELECT CAST(p.product_id AS INTEGER) AS product_id, product_name, CAST(p.supplier_id AS INTEGER) AS supplier_id,
       u.company_name AS supplier_name, available, reorder AS reorder_level,
       CAST(coalesce(sold, 0) AS BIGINT) AS sold_28_days,
       CAST(greatest(reorder - available + coalesce(sold, 0), 0) AS BIGINT) AS order_quantity
FROM p LEFT JOIN s ON s.product_id = p.product_id LEFT JOIN suppliers u ON u.supplier_id = p.supplier_id
WHERE available <= reorder
