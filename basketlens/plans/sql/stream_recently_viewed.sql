SELECT user_id, product_id, max(ts) AS viewed_at,
    row_number() OVER (PARTITION BY user_id ORDER BY viewed_at DESC, product_id)::INT AS rank
FROM traceable_events JOIN products USING (product_id)
WHERE event = 'view'
GROUP BY user_id, product_id
QUALIFY rank <= 10
