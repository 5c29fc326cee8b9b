SELECT
    order_id, customer_unique_id, order_purchase_timestamp,
    row_number() OVER history AS order_rank,
    floor(epoch(ts - lag(ts) OVER history) / 86400)::INTEGER AS days_since_previous
FROM dated_purchases
WINDOW history AS (PARTITION BY customer_unique_id ORDER BY ts, order_id)
