SELECT order_id, product_id, user_id, flagged, (order_id <> first_order_id)::INT AS expected,
    first_order_id
FROM (
    SELECT order_id, product_id, user_id, max(reordered) AS flagged,
        first(order_id) OVER (PARTITION BY user_id, product_id ORDER BY ordered_at, order_id)
            AS first_order_id
    FROM order_products JOIN shop_orders USING (order_id)
    WHERE product_id IS NOT NULL AND user_id IS NOT NULL AND ordered_at IS NOT NULL
    GROUP BY order_id, product_id, user_id, ordered_at
)
WHERE flagged IS DISTINCT FROM expected
