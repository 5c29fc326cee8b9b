WITH orders AS (
    SELECT *, epoch(TIMESTAMP '2018-05-31' - order_purchase_timestamp) / 86400 AS age
    FROM sql_order_enrichment
),
past AS (
    SELECT
        *,
        customer_unique_id IS NOT NULL AS known,
        count(customer_state) OVER (PARTITION BY customer_unique_id, customer_state) AS n_state,
        count(top_category) OVER (PARTITION BY customer_unique_id, top_category) AS n_category,
        count(payment_type) OVER (PARTITION BY customer_unique_id, payment_type) AS n_type
    FROM orders
    WHERE age >= 0
),
returning_buyers AS (
    SELECT DISTINCT customer_unique_id, 1 AS bought FROM orders WHERE age < 0 AND age >= -90
)
SELECT
    DATE '2018-05-31' AS snapshot_date,
    90 AS horizon_days,
    customer_unique_id,
    floor(min(age))::INTEGER AS recency_days,
    count(*) AS frequency,
    sum(order_value)::DECIMAL(18, 2) AS monetary,
    floor(max(age))::INTEGER AS tenure_days,
    avg(n_items) AS avg_items,
    avg(order_value) AS avg_order_value,
    avg(freight_value) AS avg_freight_value,
    max(payment_installments) AS max_installments,
    first(customer_state ORDER BY n_state DESC, customer_state DESC) FILTER (known)
        AS customer_state,
    first(top_category ORDER BY n_category DESC, top_category DESC) FILTER (known) AS top_category,
    first(payment_type ORDER BY n_type DESC, payment_type DESC) FILTER (known) AS payment_type,
    avg(review_score) AS avg_review_score,
    avg(delay_days) AS avg_delay_days,
    avg(is_late) AS pct_late_deliveries,
    avg(distance_km) AS avg_distance_km,
    coalesce(max(bought), 0) AS purchased_next_h,
    1 - purchased_next_h AS is_churn,
    CASE WHEN frequency = 1 THEN purchased_next_h END AS is_repeat
FROM past LEFT JOIN returning_buyers USING (customer_unique_id)
GROUP BY customer_unique_id
