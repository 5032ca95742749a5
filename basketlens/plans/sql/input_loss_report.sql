SELECT source, outcome, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
FROM (
    SELECT 'order_products' AS source, CASE
        WHEN line.order_id IS NULL OR product_id IS NULL THEN 'null_id'
        WHEN shop_orders.order_id IS NULL THEN 'unknown_order'
        WHEN eval_set IS DISTINCT FROM 'prior' THEN 'not_prior'
        WHEN user_id IS NULL THEN 'no_user'
        WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
        ELSE 'loaded'
    END AS outcome
    FROM order_products line LEFT JOIN shop_orders ON shop_orders.order_id = line.order_id
    UNION ALL
    SELECT 'shop_events', CASE
        WHEN user_id IS NULL OR product_id IS NULL THEN 'null_id'
        WHEN event IS NULL OR event NOT IN ('view', 'addtocart', 'transaction') THEN 'other_event'
        WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
        WHEN user_id NOT IN (SELECT user_id FROM basket_sizes) THEN 'not_customer'
        ELSE 'loaded'
    END
    FROM shop_events
)
GROUP BY source, outcome
