SELECT category_id, category_name, count(*) AS product_count
FROM aisles JOIN products USING (category_id)
GROUP BY ALL
