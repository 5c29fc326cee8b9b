WITH patched AS (
    SELECT *, false AS added FROM category_translation
    UNION ALL
    SELECT DISTINCT product_category_name, product_category_name, true
    FROM products ANTI JOIN category_translation USING (product_category_name)
    WHERE product_category_name IS NOT NULL
)
SELECT product_category_name, product_category_name_english, added, count(product_id) AS n_products
FROM patched LEFT JOIN products USING (product_category_name)
GROUP BY ALL
