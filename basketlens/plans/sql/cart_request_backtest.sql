WITH carts AS (
    SELECT *, date_trunc('month', requested_at) AS since
    FROM asked WHERE page = 'cart' AND user_id IS NOT NULL AND requested_at IS NOT NULL
),
known AS (
    SELECT since, user_id, product_id, category_id,
        sum(count(*)) OVER (PARTITION BY since, product_id) AS sold
    FROM purchase_lines JOIN shelved USING (product_id)
    JOIN (SELECT DISTINCT since FROM carts) ON ordered_at < since
    GROUP BY since, user_id, product_id, category_id
),
lists AS (
    SELECT since, seed.product_id AS seed_product_id, other.product_id,
        row_number() OVER (
            PARTITION BY since, seed.product_id ORDER BY other.sold DESC, other.product_id
        )::INT AS rank
    FROM known seed JOIN known other USING (since, user_id, category_id)
    WHERE seed.product_id <> other.product_id
    GROUP BY since, seed.product_id, other.product_id, other.sold
    QUALIFY rank <= 10
),
outcomes AS (
    SELECT rank, EXISTS (
        FROM shop_events e
        WHERE e.user_id = carts.user_id AND e.product_id = lists.product_id
            AND event IN ('addtocart', 'transaction')
            AND ts > requested_at AND ts <= requested_at + INTERVAL 24 HOURS
    ) AS taken
    FROM carts JOIN lists USING (since, seed_product_id)
)
SELECT rank, count(*) AS shown, count(*) FILTER (taken) AS followed, avg(taken::INT) AS follow_rate
FROM outcomes
GROUP BY ALL
