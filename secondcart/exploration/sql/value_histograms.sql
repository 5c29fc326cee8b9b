WITH measures (measure, x) AS (
    SELECT 'recency_days', recency_days::DOUBLE FROM customer_master_table
    UNION ALL
    SELECT 'log_monetary', log10(greatest(monetary, 1)) FROM customer_master_table
    UNION ALL
    SELECT 'log_order_value', log10(greatest(order_value, 1)) FROM order_enrichment
    WHERE order_value IS NOT NULL
    UNION ALL
    SELECT 'delivery_days', least(delivery_days, 60) FROM order_enrichment
    WHERE delivery_days IS NOT NULL
    UNION ALL
    SELECT 'days_to_second', least(days_since_previous, 400) FROM customer_order_sequence
    WHERE order_rank = 2
),
ranges AS (SELECT measure, min(x) AS lo, max(x) AS hi FROM measures GROUP BY measure),
filled AS (
    SELECT
        measure,
        CASE WHEN hi = lo THEN 0 ELSE least(59, floor(60 * (x - lo) / (hi - lo))) END AS position,
        count(*) AS n
    FROM measures JOIN ranges USING (measure)
    GROUP BY ALL
)
SELECT
    bins.measure,
    bin,
    lo + bin * (hi - lo) / 60 AS lower_edge,
    lo + (bin + 1) * (hi - lo) / 60 AS upper_edge,
    coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(60))::INTEGER AS bin FROM ranges) bins
LEFT JOIN filled ON filled.measure = bins.measure AND position = bin
