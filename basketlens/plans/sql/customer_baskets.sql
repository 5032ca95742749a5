SELECT user_id, count(*) AS n_products, list(product_id ORDER BY product_id) AS product_ids
FROM bought
GROUP BY ALL
