SELECT
    customer_unique_id,
    a.order_id AS first_order_id,
    b.order_id AS second_order_id,
    b.order_purchase_timestamp AS second_purchase_ts,
    b.days_since_previous AS days_to_second,
    b.days_since_previous <= 90 AS within_horizon
FROM customer_order_sequence a JOIN customer_order_sequence b USING (customer_unique_id)
WHERE a.order_rank = 1 AND b.order_rank = 2
