SELECT user_id, product_id, product_name, score, rank
FROM landing_lists JOIN products USING (product_id)
WHERE user_id = (
    SELECT arg_max(user_id, request_id)
    FROM asked JOIN basket_sizes USING (user_id)
    WHERE page = 'landing'
)
