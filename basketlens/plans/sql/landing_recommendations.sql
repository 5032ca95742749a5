SELECT request_id, user_id, product_id, product_name, score, rank
FROM asked JOIN landing_lists USING (user_id) JOIN products USING (product_id)
WHERE page = 'landing'
