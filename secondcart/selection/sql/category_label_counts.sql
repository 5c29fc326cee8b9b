WITH levels AS (
    SELECT
        is_repeat,
        unnest(['customer_state', 'customer_region', 'top_category', 'payment_type']) AS feature,
        unnest([customer_state, customer_region, top_category, payment_type]) AS value
    FROM first_buyer_panel
    WHERE split = 'train'
),
named AS (SELECT is_repeat, feature, nullif(value, 'missing') AS name FROM levels)
SELECT
    feature,
    coalesce(name, 'missing') AS level,
    if(name IS NULL, -1, rank() OVER (PARTITION BY feature ORDER BY name NULLS LAST) - 1)::INTEGER
        AS code,
    count(*) FILTER (is_repeat = 0) AS n_negative,
    count(*) FILTER (is_repeat = 1) AS n_positive
FROM named
GROUP BY feature, name
