WITH keys (table_name, column_names, n_rows, n_keys) AS (
    SELECT 'shop_orders', 'order_id', count(*), count(DISTINCT order_id) FROM shop_orders
    UNION ALL
    SELECT 'shop_customers', 'customer_id', count(*), count(DISTINCT customer_id)
    FROM shop_customers
    UNION ALL
    SELECT 'order_items', 'order_id,order_item_id',
        count(*), count(DISTINCT (order_id, order_item_id)) FROM order_items
    UNION ALL
    SELECT 'order_payments', 'order_id,payment_sequential',
        count(*), count(DISTINCT (order_id, payment_sequential)) FROM order_payments
    UNION ALL
    SELECT 'order_reviews', 'review_id,order_id',
        count(*), count(DISTINCT (review_id, order_id)) FROM order_reviews
    UNION ALL
    SELECT 'products', 'product_id', count(*), count(DISTINCT product_id) FROM products
    UNION ALL
    SELECT 'sellers', 'seller_id', count(*), count(DISTINCT seller_id) FROM sellers
    UNION ALL
    SELECT 'category_translation', 'product_category_name',
        count(*), count(DISTINCT product_category_name) FROM category_translation
    UNION ALL
    SELECT 'zip_lookup', 'geolocation_zip_code_prefix',
        count(*), count(DISTINCT geolocation_zip_code_prefix) FROM zip_lookup
),
rules AS (
    SELECT
        'primary_key' AS rule_type, table_name, column_names, NULL::VARCHAR AS parent_table,
        n_rows, n_rows - n_keys AS violations
    FROM keys
    UNION ALL
    SELECT
        'foreign_key', child_table, column_name, parent_table,
        count(*), count(value) FILTER (orphan)
    FROM foreign_key_rows
    GROUP BY ALL
)
SELECT *, violations = 0 AS trusted FROM rules
