SELECT product_id, product_name, category_id, category_name
FROM delivered_products LEFT JOIN delivered_aisles USING (category_id)
