WITH RECURSIVE passes AS (
    SELECT user_id, product_id, total_order, 0 AS pass, true AS shrank FROM bought
    UNION ALL
    SELECT user_id, product_id, total_order, pass + 1, bool_or(weak) OVER ()
    FROM (
        SELECT *, least(
            count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY product_id)
        ) < 5 AS weak
        FROM passes WHERE shrank
    )
    QUALIFY NOT weak
)
SELECT user_id, product_id, total_order FROM passes WHERE NOT shrank
