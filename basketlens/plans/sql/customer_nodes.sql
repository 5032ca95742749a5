SELECT user_id, count(DISTINCT order_id) AS order_count, count(*) AS purchase_count,
    count(DISTINCT product_id) AS products_bought,
    (SELECT count(*) FROM touched WHERE touched.user_id = line.user_id) AS products_interacted
FROM purchase_lines line
GROUP BY user_id
