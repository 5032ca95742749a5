WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTES AS opens
    FROM traceable_events WHERE event IN ('view', 'addtocart', 'transaction')
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM marked
)
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at,
    count(*) FILTER (event = 'view') AS view_count,
    count(*) FILTER (event = 'addtocart') AS atc_count,
    count(*) FILTER (event = 'transaction') AS trans_count,
    first(product_id ORDER BY ts DESC, product_id) AS last_product_id
FROM numbered
GROUP BY user_id, visit
