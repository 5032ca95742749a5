WITH on_shelf AS (
    SELECT product_id, category_id FROM delivered_products JOIN delivered_aisles USING (category_id)
),
liked AS (
    SELECT 'view' AS page, user_id, product_id
    FROM delivered_events SEMI JOIN delivered_edges USING (user_id)
    WHERE event IN ('view', 'addtocart', 'transaction')
    UNION
    SELECT 'cart', user_id, product_id FROM delivered_edges
),
entries AS (
    SELECT DISTINCT request_id, asked.page, liked.product_id
    FROM asked
    JOIN liked own
        ON own.page = 'view' AND own.user_id = asked.user_id AND own.product_id = seed_product_id
    JOIN on_shelf seed ON seed.product_id = seed_product_id
    JOIN delivered_edges peer ON peer.product_id = seed_product_id
    JOIN liked ON liked.page = asked.page AND liked.user_id = peer.user_id
    JOIN on_shelf other
        ON other.product_id = liked.product_id AND other.category_id = seed.category_id
    WHERE asked.page = 'view' OR liked.product_id <> seed_product_id
),
answers AS (
    SELECT request_id, page, product_id, coalesce(sum(total_order), 0)::BIGINT AS score,
        row_number() OVER (PARTITION BY request_id ORDER BY score DESC, product_id)::INT AS rank
    FROM entries LEFT JOIN delivered_edges USING (product_id)
    GROUP BY request_id, page, product_id
    QUALIFY page = 'view' OR rank <= 10
    UNION ALL
    SELECT request_id, page, product_id, score, rank
    FROM asked JOIN delivered_landing_lists USING (user_id)
    WHERE page = 'landing'
)
SELECT request_id, page, product_id, product_name, score, rank
FROM answers JOIN delivered_products USING (product_id)
