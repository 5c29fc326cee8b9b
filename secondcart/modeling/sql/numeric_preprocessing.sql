WITH medians AS (
    SELECT feature, median(x) AS fill, count(DISTINCT x) > 1 AS varies
    FROM panel_numbers WHERE split = 'train' GROUP BY feature
),
filled AS (SELECT *, coalesce(x, fill) AS y FROM panel_numbers LEFT JOIN medians USING (feature)),
moments AS (
    SELECT feature, avg(y) AS mean, if(bool_or(varies), stddev_pop(y), 1) AS scale
    FROM filled WHERE split = 'train' GROUP BY feature
),
scores AS (
    SELECT customer_unique_id, split, feature, coalesce((y - mean) / scale, 0) AS z
    FROM filled LEFT JOIN moments USING (feature)
)
SELECT * FROM scores PIVOT (
    first(z) FOR feature IN (
        'recency_days', 'avg_items', 'avg_freight_value', 'max_installments', 'avg_distance_km',
        'avg_item_price', 'promised_lead_days', 'n_categories', 'avg_photos_qty',
        'n_payment_types', 'used_voucher'
    )
)
