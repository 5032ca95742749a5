SELECT order_id, user_id, product_id, reordered FROM history_lines
