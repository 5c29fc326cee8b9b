SELECT
    order_id,
    max(order_item_id) AS n_items,
    coalesce(sum(price), 0)::DECIMAL(18, 2) AS price,
    coalesce(sum(freight_value), 0)::DECIMAL(18, 2) AS freight_value,
    sum(coalesce(i.price, 0) + coalesce(i.freight_value, 0))::DECIMAL(18, 2) AS order_value,
    count(DISTINCT seller_id) AS n_sellers
FROM order_items i
GROUP BY order_id
