WITH ranked AS (
    SELECT
        *,
        row_number() OVER (list ORDER BY score, customer_unique_id, snapshot_date) AS r,
        count(*) OVER list AS size,
        nullif(sum(label) OVER list, 0) AS positives
    FROM score_outcomes
    WINDOW list AS (PARTITION BY model_name)
),
cut AS (
    SELECT
        *,
        greatest(1, ceil((r - 1) * least(10, size) / greatest(size - 1, 1)))::INTEGER AS decile
    FROM ranked
)
SELECT
    model_name,
    decile,
    count(*) AS n,
    sum(label)::BIGINT AS n_positive,
    avg(label) AS positive_rate,
    avg(label) / (positives / size) AS lift,
    sum(sum(label)) OVER (PARTITION BY model_name ORDER BY decile DESC) / positives
        AS cumulative_capture
FROM cut
GROUP BY model_name, decile, size, positives
