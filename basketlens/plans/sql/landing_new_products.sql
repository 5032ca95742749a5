SELECT user_id, product_id, coalesce(scored.score, 0) AS score,
    if(scored.score > 0, 'peers', 'best_seller') AS source,
    row_number() OVER (
        PARTITION BY user_id
        ORDER BY scored.score DESC NULLS LAST, product_total_order DESC, product_id
    )::INT AS rank
FROM (SELECT DISTINCT user_id FROM asked WHERE page = 'landing' AND user_id IS NOT NULL)
JOIN sales ON true
ANTI JOIN bought USING (user_id, product_id)
LEFT JOIN landing_scores scored USING (user_id, product_id)
QUALIFY rank <= 10
