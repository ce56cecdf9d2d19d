-- Units and sales of each product, over active order lines created on days from {{replace1}} to before {{replace2}}.
-- {{condition}} narrows the products.
SELECT p.variant_id, v.sku, v.category_path,
       SUM(p.quantity) AS units,
       CAST(ROUND(CAST(SUM(CAST(p.quantity AS DECIMAL(10, 0)) * p.unit_price) AS DECIMAL(34, 0)) * 0.0001BD, 2) AS DECIMAL(38, 2)) AS sales
FROM order_parts p
JOIN sale_orders o ON o.id = p.order_id
JOIN inventory_variants v ON v.id = p.variant_id
WHERE collate(p.status, 'UNICODE_CI_AI') = 'ACTIVE'
  AND p.created_at >= CAST(CAST('{{replace1}}' AS DATE) AS TIMESTAMP_NTZ)
  AND p.created_at < CAST(CAST('{{replace2}}' AS DATE) AS TIMESTAMP_NTZ)
  AND ({{condition}})
GROUP BY p.variant_id, v.sku, v.category_path
