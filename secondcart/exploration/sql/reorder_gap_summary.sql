SELECT
    horizon_days,
    count(gap) AS n_repeaters,
    median(gap::DOUBLE) AS median_gap_days,
    count(*) FILTER (gap <= horizon_days) AS n_within,
    avg((gap <= horizon_days)::INTEGER) AS share_within
FROM (
    SELECT
        unnest([30, 60, 90, 120, 180]) AS horizon_days,
        if(order_rank = 2, days_since_previous, NULL) AS gap
    FROM customer_order_sequence
)
GROUP BY horizon_days
