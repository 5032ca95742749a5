SELECT user_id, product_id, product_name, score, paths, rank
FROM landing_lists JOIN products USING (product_id)
