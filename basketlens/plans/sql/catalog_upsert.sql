SELECT new.*,
    CASE
        WHEN old.product_id IS NULL THEN 'inserted'
        WHEN old.product_name IS NOT DISTINCT FROM new.product_name
            AND old.category_id IS NOT DISTINCT FROM new.category_id THEN 'unchanged'
        ELSE 'updated'
    END AS status
FROM delivered_products new LEFT JOIN products old ON old.product_id = new.product_id
UNION ALL
SELECT *, 'kept' FROM products ANTI JOIN delivered_products USING (product_id)
