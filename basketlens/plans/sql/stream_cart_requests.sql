SELECT request_id, user_id, seed_product_id, coalesce(ids, []) AS product_ids
FROM asked
LEFT JOIN (
    SELECT request_id, list(product_id ORDER BY rank) AS ids FROM page_answers GROUP BY ALL
) USING (request_id)
WHERE page = 'cart'
