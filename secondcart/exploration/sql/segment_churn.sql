WITH memberships AS (
    SELECT
        purchased_next_h,
        unnest(['all', 'first_time', 'recurrent', 'recent', 'recent_recurrent']) AS segment,
        unnest([
            true, frequency = 1, frequency > 1, recency_days <= 180,
            frequency > 1 AND recency_days <= 180
        ]) AS member
    FROM customer_master_table
)
SELECT
    segment,
    count(*) FILTER (member) AS n_persons,
    count(*) FILTER (member AND purchased_next_h = 1) AS n_purchased,
    avg(purchased_next_h) FILTER (member) AS purchase_rate,
    1 - purchase_rate AS churn_rate
FROM memberships
GROUP BY segment
