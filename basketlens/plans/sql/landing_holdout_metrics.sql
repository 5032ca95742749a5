WITH truth AS (SELECT * FROM next_bought SEMI JOIN basket_sizes USING (user_id)),
best AS (
    SELECT product_id, row_number() OVER (ORDER BY product_total_order DESC, product_id) AS rank
    FROM sales QUALIFY rank <= 10
),
per_user AS (
    SELECT method, user_id, count(rank) AS hits, count(*) AS wanted, min(rank) AS first_hit
    FROM (
        SELECT 'landing' AS method, user_id, rank
        FROM truth LEFT JOIN landing_lists USING (user_id, product_id)
        UNION ALL
        SELECT 'best_sellers', user_id, rank FROM truth LEFT JOIN best USING (product_id)
    )
    GROUP BY ALL
)
SELECT method, count(*) AS users, avg((hits > 0)::INT) AS hit_rate,
    avg(hits / 10) AS precision_at_10, avg(hits / wanted) AS recall_at_10,
    avg(coalesce(1 / first_hit, 0)) AS mrr
FROM per_user
GROUP BY ALL
