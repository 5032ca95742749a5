WITH
-- The history
history_lines AS (
    SELECT order_id, user_id, product_id, reordered, ordered_at
    FROM order_products JOIN shop_orders USING (order_id)
    WHERE eval_set = 'prior' AND user_id IS NOT NULL AND product_id IS NOT NULL
),
purchase_lines AS (
    SELECT * FROM history_lines SEMI JOIN products USING (product_id)
),
bought AS (
    SELECT user_id, product_id, count(*) AS total_order,
        coalesce(sum(reordered), 0)::BIGINT AS reorder_count
    FROM purchase_lines GROUP BY ALL
),
basket_sizes AS (
    SELECT user_id, count(*) AS size FROM bought GROUP BY ALL
),
sales AS (
    SELECT product_id, sum(total_order)::BIGINT AS product_total_order, count(*) AS buyers
    FROM bought GROUP BY ALL
),
next_bought AS (
    SELECT DISTINCT user_id, product_id
    FROM order_products JOIN shop_orders USING (order_id) JOIN products USING (product_id)
    WHERE eval_set = 'train' AND user_id IS NOT NULL
),
shelved AS (
    SELECT product_id, category_id FROM products JOIN aisles USING (category_id)
),
traceable_events AS (
    SELECT * FROM shop_events
    WHERE ts IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
),
touched AS (
    SELECT user_id, product_id,
        nullif(count(*) FILTER (event = 'view'), 0) AS view_count,
        nullif(count(*) FILTER (event = 'addtocart'), 0) AS atc_count,
        nullif(count(*) FILTER (event = 'transaction'), 0) AS trans_count,
        max(ts) AS last_event_at
    FROM shop_events JOIN products USING (product_id) JOIN basket_sizes USING (user_id)
    WHERE event IN ('view', 'addtocart', 'transaction')
    GROUP BY ALL
),
asked AS (
    SELECT DISTINCT request_id, requested_at, page, user_id, product_id AS seed_product_id
    FROM rec_requests
),

-- Similarity
basket_scores AS (
    SELECT pair.*, shared / (mine.size + theirs.size - shared) AS score
    FROM (
        SELECT a.user_id, b.user_id AS other_id, count(*) AS shared
        FROM bought a JOIN bought b ON a.product_id = b.product_id AND a.user_id <> b.user_id
        GROUP BY ALL
    ) pair
    JOIN basket_sizes mine ON mine.user_id = pair.user_id
    JOIN basket_sizes theirs ON theirs.user_id = pair.other_id
),
peers AS (
    SELECT user_id, other_id, score,
        row_number() OVER (PARTITION BY user_id ORDER BY score DESC, other_id)::INT AS rank
    FROM basket_scores WHERE score >= 0.1 QUALIFY rank <= 3
),

-- Lists
landing_paths AS NOT MATERIALIZED (
    SELECT mine.user_id, mine.product_id AS shared_id, shared.total_order, onward.product_id
    FROM bought mine
    JOIN bought shared ON shared.product_id = mine.product_id AND shared.user_id <> mine.user_id
    JOIN bought onward ON onward.user_id = shared.user_id AND onward.product_id <> mine.product_id
),
landing_scores AS (
    SELECT user_id, product_id, sum(total_order)::BIGINT AS score, count(*) AS paths
    FROM landing_paths GROUP BY ALL
),
landing_lists AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id)::INT AS rank
    FROM landing_scores QUALIFY rank <= 10
),
page_entries AS (
    SELECT liked.page, seed.product_id AS seed_product_id, liked.product_id, count(*) AS peer_count
    FROM (bought JOIN shelved USING (product_id)) seed
    JOIN (
        SELECT 'view' AS page, user_id, product_id FROM touched
        UNION ALL
        SELECT 'cart', user_id, product_id FROM bought
    ) liked ON liked.user_id = seed.user_id
    JOIN shelved ON shelved.product_id = liked.product_id AND shelved.category_id = seed.category_id
    WHERE liked.page = 'view' OR liked.product_id <> seed.product_id
    GROUP BY ALL
),
page_lists AS (
    SELECT page_entries.*, product_total_order,
        row_number() OVER (
            PARTITION BY page, seed_product_id
            ORDER BY product_total_order DESC NULLS LAST, product_id
        )::INT AS rank
    FROM page_entries LEFT JOIN sales USING (product_id)
    QUALIFY page = 'view' OR rank <= 10
),
page_answers AS (
    SELECT request_id, asked.page, asked.user_id, asked.seed_product_id, list.product_id,
        product_name, peer_count, product_total_order, rank
    FROM asked
    JOIN touched ON touched.user_id = asked.user_id AND touched.product_id = asked.seed_product_id
    JOIN page_lists list USING (page, seed_product_id)
    JOIN products ON products.product_id = list.product_id
),

-- The delivery: each line's fields as text (f), and as ids or null (ids)
feed_lines AS (
    SELECT 'aisles_csv' AS feed, true AS quoted, * FROM aisles_csv
    UNION ALL SELECT 'products_csv', true, * FROM products_csv
    UNION ALL SELECT 'orders_csv', false, * FROM orders_csv
    UNION ALL SELECT 'order_products_csv', false, * FROM order_products_csv
    UNION ALL SELECT 'events_csv', false, * FROM events_csv
),
feed_fields AS (
    SELECT *, [try_cast(regexp_extract(x, '^[0-9]{1,18}$') AS BIGINT) FOR x IN f] AS ids
    FROM (
        SELECT *,
            NOT quoted OR regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') AS readable,
            CASE WHEN quoted THEN [
                if(x[1] = '"', replace(x[2:-2], '""', '"'), x)
                FOR x IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
            ] ELSE string_split(line, ',') END AS f
        FROM feed_lines WHERE line_no > 1
    )
),
delivered_products AS (
    SELECT ids[1] AS product_id, nullif(f[2], '') AS product_name, ids[3] AS category_id
    FROM feed_fields
    WHERE feed = 'products_csv' AND readable AND ids[1] IS NOT NULL
        AND (ids[3] IS NOT NULL OR f[3] = '')
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY product_name NULLS FIRST, category_id NULLS FIRST
    ) = 1
),
delivered_aisles AS (
    SELECT ids[1] AS category_id, nullif(f[2], '') AS category_name
    FROM feed_fields
    WHERE feed = 'aisles_csv' AND readable AND ids[1] IS NOT NULL AND len(f) >= 2
    QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY file_name DESC, line_no DESC) = 1
),
delivered_purchases AS (
    SELECT o.ids[2] AS user_id, l.ids[2] AS product_id, count(*) AS total_order,
        count(*) FILTER (l.f[4] = '1') AS reorder_count
    FROM feed_fields o JOIN feed_fields l ON o.ids[1] = l.ids[1]
    WHERE o.feed = 'orders_csv' AND o.ids[2] IS NOT NULL AND o.f[3] = 'prior'
        AND l.feed = 'order_products_csv' AND l.ids[2] IS NOT NULL AND l.f[4] IN ('0', '1')
    GROUP BY ALL
),
delivered_events AS (
    SELECT ids[2] AS user_id, ids[4] AS product_id, f[3] AS event, count(*) AS event_count
    FROM feed_fields
    WHERE feed = 'events_csv' AND ids[2] IS NOT NULL AND ids[4] IS NOT NULL AND f[3] <> ''
    GROUP BY ALL
),
delivered_edges AS (
    SELECT * FROM delivered_purchases SEMI JOIN delivered_products USING (product_id)
),
delivered_landing_lists AS (
    SELECT mine.user_id, onward.product_id, sum(shared.total_order)::BIGINT AS score,
        row_number() OVER (
            PARTITION BY mine.user_id ORDER BY score DESC, onward.product_id
        )::INT AS rank
    FROM delivered_edges mine
    JOIN delivered_edges shared
        ON shared.product_id = mine.product_id AND shared.user_id <> mine.user_id
    JOIN delivered_edges onward
        ON onward.user_id = shared.user_id AND onward.product_id <> mine.product_id
    GROUP BY mine.user_id, onward.product_id
    QUALIFY rank <= 10
)
