WITH paid AS (
    SELECT DISTINCT user_id, product_id, ts AS paid_at
    FROM traceable_events WHERE event = 'transaction'
),
nearby AS (
    SELECT paid.*, o.order_id, eval_set, abs(epoch_us(ordered_at) - epoch_us(paid_at)) AS distance,
        EXISTS (
            FROM order_products l WHERE l.order_id = o.order_id AND l.product_id = paid.product_id
        ) AS matched
    FROM paid LEFT JOIN shop_orders o ON o.user_id = paid.user_id
        AND ordered_at BETWEEN paid_at - INTERVAL 24 HOURS AND paid_at + INTERVAL 24 HOURS
)
SELECT user_id, product_id, paid_at,
    if(matched, 'matched', if(nearby.order_id IS NULL, 'no_order', 'no_line')) AS outcome,
    if(matched, nearby.order_id, NULL) AS order_id, if(matched, nearby.eval_set, NULL) AS eval_set
FROM nearby
QUALIFY row_number() OVER (
    PARTITION BY user_id, product_id, paid_at ORDER BY matched DESC, distance, nearby.order_id
) = 1
