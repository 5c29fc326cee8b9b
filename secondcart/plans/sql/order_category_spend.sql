-- What each order spent per category, null included.
SELECT
    order_id,
    coalesce(product_category_name_english, product_category_name) AS category,
    sum(price) AS spend
FROM order_items
LEFT JOIN products USING (product_id)
LEFT JOIN category_translation USING (product_category_name)
GROUP BY ALL
