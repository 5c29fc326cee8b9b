WITH checked AS (
    SELECT
        order_id, order_item_id, product_id, seller_id,
        order_id NOT IN (SELECT order_id FROM shop_orders) AS missing_order,
        product_id NOT IN (SELECT product_id FROM products) AS missing_product,
        seller_id NOT IN (SELECT seller_id FROM sellers) AS missing_seller
    FROM order_items
)
SELECT *, NOT (missing_order OR missing_product OR missing_seller) AS accepted FROM checked
