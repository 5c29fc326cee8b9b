WITH raw AS (
    SELECT
        customer_unique_id,
        split,
        unnest(['top_category', 'payment_type']) AS feature,
        unnest([top_category, payment_type]) AS value
    FROM first_buyer_panel
),
fills AS (
    SELECT feature, value AS fill FROM raw
    WHERE split = 'train' AND value IS NOT NULL
    GROUP BY feature, value
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value) = 1
),
filled AS (SELECT *, coalesce(value, fill) AS level FROM raw LEFT JOIN fills USING (feature)),
slots AS (
    SELECT
        feature,
        level,
        count(*) < 200 AS rare,
        dense_rank() OVER (PARTITION BY feature ORDER BY if(rare, NULL, level) NULLS LAST) AS number
    FROM filled
    WHERE split = 'train' AND level IS NOT NULL
    GROUP BY feature, level
)
SELECT
    customer_unique_id, feature, split, level,
    (number - 1)::INTEGER AS slot,
    coalesce(rare, false) AS is_pooled,
    coalesce(max(number) OVER (PARTITION BY feature), 0)::INTEGER AS n_slots
FROM filled LEFT JOIN slots USING (feature, level)
