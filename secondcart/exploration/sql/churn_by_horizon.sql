WITH persons AS (
    SELECT horizon_days, NOT bool_or(ts > t AND ts <= t + to_days(horizon_days)) AS churned
    FROM (
        SELECT *, TIMESTAMP '2018-05-31' AS t, unnest([30, 60, 90, 120, 180]) AS horizon_days
        FROM dated_purchases
    )
    GROUP BY horizon_days, customer_unique_id
    HAVING bool_or(ts <= t)
)
SELECT
    horizon_days,
    count(*) AS n_active,
    count(*) FILTER (churned) AS n_churned,
    avg(churned::INTEGER) AS churn_rate
FROM persons
GROUP BY horizon_days
