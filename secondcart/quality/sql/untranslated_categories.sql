SELECT product_category_name, count(*) AS n_products
FROM products ANTI JOIN category_translation USING (product_category_name)
WHERE product_category_name IS NOT NULL
GROUP BY product_category_name
