WITH ranked AS (
    SELECT
        *,
        row_number() OVER (list ORDER BY score, customer_unique_id) AS score_rank,
        count(*) OVER list AS n
    FROM issued_scores
    WINDOW list AS (PARTITION BY model_name, snapshot_date)
)
SELECT
    * EXCLUDE (n),
    greatest(1, ceil((score_rank - 1) * least(10, n) / greatest(n - 1, 1)))::INTEGER AS decile
FROM ranked
