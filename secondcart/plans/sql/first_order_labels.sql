SELECT
    a.customer_unique_id,
    a.order_id AS first_order_id,
    a.order_purchase_timestamp AS first_purchase_ts,
    b.days_since_previous AS days_to_second,
    coalesce(b.days_since_previous <= 90, false)::INTEGER AS is_repeat
FROM customer_order_sequence a
LEFT JOIN customer_order_sequence b
    ON b.customer_unique_id = a.customer_unique_id AND b.order_rank = 2
WHERE a.order_rank = 1
    AND a.order_purchase_timestamp <= (SELECT max(ts) - INTERVAL 90 DAY FROM valid_sales)
