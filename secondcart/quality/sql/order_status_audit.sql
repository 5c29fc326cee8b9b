SELECT
    order_status,
    count(*) AS n_orders,
    coalesce(order_status NOT IN ('canceled', 'unavailable'), true) AS is_valid,
    min(order_purchase_timestamp) AS first_purchase_ts,
    max(order_purchase_timestamp) AS last_purchase_ts,
    (SELECT max(ts) FROM valid_sales) AS data_end
FROM shop_orders
GROUP BY order_status
