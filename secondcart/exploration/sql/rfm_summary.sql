WITH measures AS (
    SELECT
        unnest(['recency_days', 'frequency', 'monetary', 'tenure_days']) AS feature,
        unnest([recency_days, frequency, monetary::DOUBLE, tenure_days]) AS x
    FROM customer_master_table
)
SELECT
    feature, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3,
    max(x) AS max_value
FROM measures
GROUP BY feature
