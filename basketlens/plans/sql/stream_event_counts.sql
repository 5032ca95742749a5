SELECT user_id, product_id, event, count(*) AS event_count
FROM shop_events
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event <> ''
GROUP BY ALL
