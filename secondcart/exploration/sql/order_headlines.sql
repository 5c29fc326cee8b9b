SELECT
    count(*) AS n_orders,
    median(order_value::DOUBLE) AS median_order_value,
    median(delivery_days::DOUBLE) AS median_delivery_days,
    avg(is_late) AS late_share
FROM order_enrichment
