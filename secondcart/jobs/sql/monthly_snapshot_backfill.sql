WITH orders AS (
    SELECT *, epoch(snapshot_date::TIMESTAMP - ts) / 86400 AS age
    FROM dated_purchases
    LEFT JOIN order_item_totals USING (order_id)
    JOIN observable_cutoffs ON ts <= snapshot_date + INTERVAL 90 DAY
)
SELECT
    snapshot_date,
    customer_unique_id,
    count(*) FILTER (age >= 0) AS frequency,
    floor(min(age) FILTER (age >= 0))::INTEGER AS recency_days,
    floor(max(age))::INTEGER AS tenure_days,
    coalesce(sum(order_value) FILTER (age >= 0), 0)::DECIMAL(18, 2) AS monetary,
    bool_or(age < 0)::INTEGER AS purchased_next_h,
    1 - purchased_next_h AS is_churn,
    CASE WHEN frequency = 1 THEN purchased_next_h END AS is_repeat
FROM orders
GROUP BY snapshot_date, customer_unique_id
HAVING frequency > 0
