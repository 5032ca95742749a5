WITH viewed AS (
    SELECT user_id, product_id, min(ts) AS viewed_at
    FROM traceable_events JOIN products USING (product_id) WHERE event = 'view' GROUP BY ALL
),
added AS (
    SELECT user_id, product_id, min(ts) AS added_at
    FROM traceable_events JOIN viewed USING (user_id, product_id)
    WHERE event = 'addtocart' AND ts >= viewed_at GROUP BY ALL
),
paid AS (
    SELECT user_id, product_id, min(ts) AS paid_at
    FROM traceable_events JOIN added USING (user_id, product_id)
    WHERE event = 'transaction' AND ts >= added_at GROUP BY ALL
)
SELECT product_id, count(*) AS viewers, count(added_at) AS carters, count(paid_at) AS converters,
    converters / viewers AS conversion
FROM viewed LEFT JOIN added USING (user_id, product_id) LEFT JOIN paid USING (user_id, product_id)
GROUP BY product_id
