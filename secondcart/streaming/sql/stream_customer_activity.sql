SELECT
    customer_unique_id,
    min(ts) AS first_purchase_ts,
    max(ts) AS last_purchase_ts,
    count(*) AS frequency,
    coalesce(sum(order_value), 0)::DECIMAL(18, 2) AS monetary,
    count(*) = 1 AS is_first_time
FROM dated_purchases LEFT JOIN order_item_totals USING (order_id)
GROUP BY customer_unique_id
