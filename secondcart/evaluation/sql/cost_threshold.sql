WITH candidates AS (
    SELECT model_name, score AS threshold FROM score_outcomes
    UNION
    SELECT model_name, NULL FROM score_outcomes
),
counted AS (
    SELECT
        model_name,
        threshold,
        count(*) FILTER (score >= threshold) AS n_contacted,
        count(*) FILTER (score >= threshold AND label = 0) AS n_wasted,
        count(*) FILTER ((score >= threshold) IS NOT TRUE AND label = 1) AS n_missed,
        count(*) FILTER (label = 1) AS n_positive,
        count(*) FILTER (label = 0) AS n_negative,
        (
            SELECT avg(coalesce(order_value, 0))
            FROM first_buyer_labels LEFT JOIN order_item_totals ON order_id = first_order_id
        ) AS sale
    FROM candidates JOIN score_outcomes USING (model_name)
    GROUP BY model_name, threshold
),
priced AS (
    SELECT
        *,
        10 * n_wasted + sale * n_missed AS total_cost,
        min(10 * n_wasted + sale * n_missed) OVER (PARTITION BY model_name) AS lowest
    FROM counted
)
SELECT
    model_name,
    threshold,
    n_contacted,
    n_wasted,
    n_missed,
    coalesce((n_positive - n_missed) / nullif(n_positive, 0), 0) AS capture,
    total_cost,
    sale * n_positive AS cost_nobody,
    10 * n_negative::DOUBLE AS cost_everyone
FROM priced
WHERE total_cost - lowest <= 1e-9 * abs(lowest)
QUALIFY n_contacted = min(n_contacted) OVER (PARTITION BY model_name)
