-- Per order date and product supplier: distinct products and lines.
SELECT h.order_date, p.supplier_id, count(DISTINCT d.product_id) AS n_products, count(*) AS n_lines
FROM order_details d JOIN order_headers h ON d.order_id = h.order_id
JOIN products p ON d.product_id = p.product_id
WHERE h.order_date IS NOT NULL
GROUP BY h.order_date, p.supplier_id
