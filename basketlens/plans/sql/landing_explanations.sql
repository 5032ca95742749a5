SELECT user_id, product_id, score, rank, shared_id AS because_product_id,
    sum(total_order)::BIGINT AS contribution
FROM landing_lists JOIN landing_paths USING (user_id, product_id)
WHERE user_id IN (SELECT user_id FROM asked WHERE page = 'landing')
GROUP BY user_id, product_id, score, rank, shared_id
QUALIFY row_number() OVER (
    PARTITION BY user_id, product_id ORDER BY contribution DESC, shared_id
) = 1
