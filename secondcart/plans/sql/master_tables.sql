-- The full customer table at every observable cutoff and at the report cutoff.
WITH cutoffs AS (SELECT snapshot_date FROM observable_cutoffs UNION SELECT DATE '2018-05-31'),
orders AS (
    SELECT *, order_purchase_timestamp AS ts, snapshot_date::TIMESTAMP AS t
    FROM order_enrichment
    JOIN cutoffs ON order_purchase_timestamp <= snapshot_date + INTERVAL 90 DAY
    WHERE customer_unique_id IS NOT NULL
),
past AS (
    SELECT
        *,
        count(customer_state) OVER (PARTITION BY t, customer_unique_id, customer_state) AS n_state,
        count(top_category) OVER (PARTITION BY t, customer_unique_id, top_category) AS n_category,
        count(payment_type) OVER (PARTITION BY t, customer_unique_id, payment_type) AS n_type
    FROM orders
    WHERE ts <= t
),
returning_buyers AS (SELECT DISTINCT t, customer_unique_id, 1 AS bought FROM orders WHERE ts > t)
SELECT
    snapshot_date,
    90 AS horizon_days,
    customer_unique_id,
    floor(min(epoch(t - ts)) / 86400)::INTEGER AS recency_days,
    count(*) AS frequency,
    coalesce(sum(order_value), 0)::DECIMAL(18, 2) AS monetary,
    floor(max(epoch(t - ts)) / 86400)::INTEGER AS tenure_days,
    avg(n_items) AS avg_items,
    avg(order_value) AS avg_order_value,
    avg(freight_value) AS avg_freight_value,
    max(payment_installments) AS max_installments,
    first(customer_state ORDER BY n_state DESC, customer_state DESC) AS customer_state,
    first(top_category ORDER BY n_category DESC, top_category DESC) AS top_category,
    first(payment_type ORDER BY n_type DESC, payment_type DESC) AS payment_type,
    avg(review_score) AS avg_review_score,
    avg(delay_days) AS avg_delay_days,
    avg(is_late) AS pct_late_deliveries,
    avg(distance_km) AS avg_distance_km,
    coalesce(max(bought), 0) AS purchased_next_h,
    1 - purchased_next_h AS is_churn,
    CASE WHEN frequency = 1 THEN purchased_next_h END AS is_repeat
FROM past LEFT JOIN returning_buyers USING (t, customer_unique_id)
GROUP BY snapshot_date, customer_unique_id
