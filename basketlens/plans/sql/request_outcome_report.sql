SELECT page,
    CASE
        WHEN page IS NULL OR page NOT IN ('landing', 'view', 'cart') THEN 'other_page'
        WHEN NOT EXISTS (FROM bought WHERE bought.user_id = asked.user_id) THEN 'not_customer'
        WHEN page = 'landing' THEN 'eligible'
        WHEN NOT EXISTS (
            FROM touched WHERE touched.user_id = asked.user_id AND product_id = seed_product_id
        ) THEN 'no_interaction'
        WHEN seed_product_id NOT IN (SELECT product_id FROM shelved) THEN 'no_category'
        ELSE 'eligible'
    END AS outcome,
    count(*) AS request_count
FROM asked
GROUP BY page, outcome
