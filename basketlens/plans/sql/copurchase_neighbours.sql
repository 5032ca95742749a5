SELECT a.user_id, b.user_id AS other_id, count(*) AS shared_products,
    sum(b.total_order)::BIGINT AS weight,
    row_number() OVER (PARTITION BY a.user_id ORDER BY weight DESC, other_id)::INT AS rank
FROM bought a JOIN bought b ON a.product_id = b.product_id AND a.user_id <> b.user_id
GROUP BY a.user_id, b.user_id
QUALIFY rank <= 10
