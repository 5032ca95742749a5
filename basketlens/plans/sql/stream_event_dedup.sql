SELECT DISTINCT ts, user_id, event, product_id FROM traceable_events WHERE event IS NOT NULL
