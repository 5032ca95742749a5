SELECT request_id, page, product_id, product_name, score, rank
FROM asked JOIN landing_lists USING (user_id) JOIN products USING (product_id)
WHERE page = 'landing'
UNION ALL
SELECT request_id, page, product_id, product_name, coalesce(product_total_order, 0), rank
FROM page_answers
