SELECT order_items.*, coalesce(product_category_name_english, product_category_name, 'unknown') AS category
FROM order_items
LEFT JOIN products USING (product_id)
LEFT JOIN product_category_name_translation USING (product_category_name)
