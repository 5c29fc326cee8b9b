-- Every child row of the seven foreign keys, and whether its parent is missing.
SELECT
    'shop_orders' AS child_table, 'customer_id' AS column_name, 'shop_customers' AS parent_table,
    customer_id AS value, customer_id NOT IN (SELECT customer_id FROM shop_customers) AS orphan
FROM shop_orders
UNION ALL
SELECT 'order_items', 'order_id', 'shop_orders',
    order_id, order_id NOT IN (SELECT order_id FROM shop_orders) FROM order_items
UNION ALL
SELECT 'order_payments', 'order_id', 'shop_orders',
    order_id, order_id NOT IN (SELECT order_id FROM shop_orders) FROM order_payments
UNION ALL
SELECT 'order_reviews', 'order_id', 'shop_orders',
    order_id, order_id NOT IN (SELECT order_id FROM shop_orders) FROM order_reviews
UNION ALL
SELECT 'order_items', 'product_id', 'products',
    product_id, product_id NOT IN (SELECT product_id FROM products) FROM order_items
UNION ALL
SELECT 'order_items', 'seller_id', 'sellers',
    seller_id, seller_id NOT IN (SELECT seller_id FROM sellers) FROM order_items
UNION ALL
SELECT 'products', 'product_category_name', 'category_translation', product_category_name,
    product_category_name NOT IN (SELECT product_category_name FROM category_translation)
FROM products
