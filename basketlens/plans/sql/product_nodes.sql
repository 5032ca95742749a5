SELECT product_id, product_name, category_id, category_name
FROM products LEFT JOIN aisles USING (category_id)
