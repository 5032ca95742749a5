WITH steps AS (
    SELECT *, lead(product_id) OVER timeline AS next_product_id, lead(ts) OVER timeline AS next_ts
    FROM (
        SELECT DISTINCT user_id, ts, product_id
        FROM traceable_events JOIN products USING (product_id) WHERE event = 'view'
    )
    WINDOW timeline AS (PARTITION BY user_id ORDER BY ts, product_id)
)
SELECT product_id, next_product_id, count(DISTINCT user_id) AS users, count(*) AS step_count,
    row_number() OVER (
        PARTITION BY product_id ORDER BY users DESC, step_count DESC, next_product_id
    )::INT AS rank
FROM steps
WHERE next_product_id <> product_id AND next_ts <= ts + INTERVAL 30 MINUTES
GROUP BY product_id, next_product_id
QUALIFY rank <= 10
