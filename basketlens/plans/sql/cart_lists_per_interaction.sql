SELECT user_id, seed_product_id, product_id, product_name, peer_count, product_total_order, rank
FROM (SELECT user_id, product_id AS seed_product_id FROM touched)
JOIN page_lists USING (seed_product_id)
JOIN products USING (product_id)
WHERE page = 'cart'
