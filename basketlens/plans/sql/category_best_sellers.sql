SELECT category_id, category_name, product_id, product_name, product_total_order, buyers,
    product_total_order / sum(product_total_order) OVER (PARTITION BY category_id)
        AS category_share,
    row_number() OVER (
        PARTITION BY category_id ORDER BY product_total_order DESC, product_id
    )::INT AS rank
FROM sales JOIN products USING (product_id) JOIN aisles USING (category_id)
QUALIFY rank <= 10
