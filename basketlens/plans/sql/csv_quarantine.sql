SELECT feed, file_name, line_no, line,
    CASE
        WHEN line = '' THEN 'blank'
        WHEN NOT readable THEN 'quoting'
        WHEN len(f) < CASE
            WHEN feed = 'aisles_csv' THEN 2
            WHEN feed IN ('products_csv', 'orders_csv') THEN 3
            ELSE 4
        END THEN 'short'
        WHEN CASE feed
            WHEN 'aisles_csv' THEN ids[1] IS NULL
            WHEN 'products_csv' THEN ids[1] IS NULL OR (ids[3] IS NULL AND f[3] <> '')
            WHEN 'events_csv' THEN ids[2] IS NULL OR ids[4] IS NULL
            ELSE ids[1] IS NULL OR ids[2] IS NULL
        END THEN 'id'
        WHEN feed = 'order_products_csv' AND f[4] NOT IN ('0', '1') THEN 'value'
        WHEN feed = 'events_csv' AND f[3] = '' THEN 'value'
    END AS reason
FROM feed_fields
WHERE reason IS NOT NULL
