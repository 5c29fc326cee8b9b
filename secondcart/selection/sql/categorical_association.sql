WITH observed AS (
    SELECT feature, level, unnest([0, 1]) AS label, unnest([n_negative, n_positive]) AS o
    FROM category_label_counts
),
cells AS (
    SELECT
        *,
        sum(o) OVER (PARTITION BY feature, level) * sum(o) OVER (PARTITION BY feature, label)
            / sum(o) OVER (PARTITION BY feature) AS e,
        if(count(*) OVER (PARTITION BY feature) = 4, 0.5, 0) AS correction
    FROM observed
),
measured AS (
    SELECT
        feature,
        count(DISTINCT level)::INTEGER AS n_levels,
        CASE WHEN n_levels > 1 AND min(e) > 0 THEN
            sum(pow(greatest(abs(o - e) - correction, 0), 2) / e)
        END AS chi_square,
        sqrt(chi_square / sum(o)) AS cramers_v,
        sum(CASE WHEN o > 0 THEN o * ln(o / e) END) / sum(o) AS nats
    FROM cells
    GROUP BY feature
)
SELECT
    feature, n_levels, chi_square, cramers_v,
    if(nats < 1e-12, 0, nats) AS mutual_information,
    feature = if(
        (SELECT coalesce(cramers_v, 0) FROM measured WHERE feature = 'customer_state')
        > (SELECT coalesce(cramers_v, 0) FROM measured WHERE feature = 'customer_region') + 1e-12,
        'customer_region',
        'customer_state'
    ) AS redundant
FROM measured
