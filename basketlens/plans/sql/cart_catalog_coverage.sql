WITH lists AS (SELECT * FROM page_lists JOIN shelved USING (product_id) WHERE page = 'cart')
SELECT category_id, product_count, count(DISTINCT seed_product_id) AS with_list,
    count(DISTINCT product_id) AS suggested, count(product_id) AS slots,
    suggested / product_count AS coverage
FROM (SELECT category_id, count(*) AS product_count FROM shelved GROUP BY ALL)
LEFT JOIN lists USING (category_id)
GROUP BY category_id, product_count
