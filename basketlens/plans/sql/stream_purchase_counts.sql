SELECT user_id, product_id, count(*) AS total_order,
    coalesce(sum(reordered), 0)::BIGINT AS reorder_count, max(ordered_at) AS last_ordered_at
FROM history_lines
GROUP BY ALL
