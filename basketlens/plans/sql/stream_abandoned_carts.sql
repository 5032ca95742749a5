SELECT DISTINCT user_id, product_id, ts AS added_at,
    if((SELECT max(ts) FROM traceable_events) > ts + INTERVAL 24 HOURS, 'abandoned', 'pending')
        AS status
FROM traceable_events added
WHERE event = 'addtocart' AND NOT EXISTS (
    FROM traceable_events paid
    WHERE paid.event = 'transaction'
        AND paid.user_id = added.user_id AND paid.product_id = added.product_id
        AND paid.ts BETWEEN added.ts AND added.ts + INTERVAL 24 HOURS
)
