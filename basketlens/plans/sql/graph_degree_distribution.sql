SELECT *, count(*) AS node_count
FROM (
    SELECT 'customer' AS node_type, 'purchase' AS edge_type, size AS degree FROM basket_sizes
    UNION ALL
    SELECT 'customer', 'interaction', count(product_id)
    FROM basket_sizes LEFT JOIN touched USING (user_id) GROUP BY user_id
    UNION ALL
    SELECT 'product', 'purchase', count(user_id)
    FROM products LEFT JOIN bought USING (product_id) GROUP BY product_id
    UNION ALL
    SELECT 'product', 'interaction', count(user_id)
    FROM products LEFT JOIN touched USING (product_id) GROUP BY product_id
)
GROUP BY ALL
