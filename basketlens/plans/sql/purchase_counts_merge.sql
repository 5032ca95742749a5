SELECT user_id, product_id, sum(total_order)::BIGINT AS total_order,
    coalesce(sum(reorder_count), 0)::BIGINT AS reorder_count, sum(added)::BIGINT AS added_orders
FROM (
    SELECT *, total_order AS added FROM delivered_purchases
    UNION ALL
    SELECT user_id, product_id, 1, reordered, 0 FROM history_lines
)
GROUP BY ALL
