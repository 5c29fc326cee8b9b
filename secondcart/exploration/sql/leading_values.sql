WITH mentions AS (
    SELECT
        unnest(['customer_state', 'top_category', 'payment_type']) AS dimension,
        unnest([customer_state, top_category, payment_type]) AS value
    FROM order_enrichment
)
SELECT
    dimension,
    value,
    (row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, value))::INTEGER AS position,
    count(*) AS n_orders,
    count(*) / (SELECT count(*) FROM order_enrichment) AS share
FROM mentions
WHERE value IS NOT NULL
GROUP BY dimension, value
QUALIFY dimension = 'payment_type' OR position <= if(dimension = 'customer_state', 10, 12)
