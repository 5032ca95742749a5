SELECT 'belongs_to' AS edge_type, product_id AS source_id, category_id AS target_id,
    1::DOUBLE AS weight
FROM shelved
UNION ALL
SELECT 'purchase', user_id, product_id, total_order FROM bought
UNION ALL
SELECT 'interaction', user_id, product_id, list_sum([view_count, atc_count, trans_count])
FROM touched
UNION ALL
SELECT 'similar', user_id, other_id, score FROM peers
