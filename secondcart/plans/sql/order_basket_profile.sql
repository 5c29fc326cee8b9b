WITH lines AS (
    SELECT *, count(seller_state) OVER (PARTITION BY order_id, seller_state) AS state_items
    FROM order_items LEFT JOIN products USING (product_id) LEFT JOIN sellers USING (seller_id)
)
SELECT
    order_id,
    count(DISTINCT product_category_name) AS n_categories,
    avg(product_photos_qty) AS avg_photos_qty,
    avg(product_description_lenght) AS avg_description_len,
    avg(product_weight_g) AS avg_product_weight_g,
    avg(product_length_cm::HUGEINT * product_height_cm * product_width_cm)
        AS avg_product_volume_cm3,
    first(seller_state ORDER BY state_items DESC, seller_state) AS seller_state
FROM lines
GROUP BY order_id
