SELECT user_id, product_id, count(*) AS total_order, sum(reordered)::BIGINT AS reorder_count,
    max(ordered_at) AS last_ordered_at,
    row_number() OVER (
        PARTITION BY user_id
        ORDER BY reorder_count DESC, last_ordered_at DESC NULLS LAST, product_id
    )::INT AS rank
FROM purchase_lines
GROUP BY user_id, product_id
HAVING reorder_count > 0
QUALIFY rank <= 10
