WITH ranked AS (
    SELECT
        *,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
        avg(label) OVER (PARTITION BY model_name ORDER BY score DESC) AS precision_here
    FROM score_outcomes
    WINDOW rising AS (PARTITION BY model_name ORDER BY score)
),
totals AS (
    SELECT
        model_name,
        count(*) AS n,
        sum(label)::BIGINT AS n_positive,
        (avg(mid_rank) FILTER (label = 1) - (n_positive + 1) / 2) / nullif(n - n_positive, 0)
            AS auc,
        avg(precision_here) FILTER (label = 1) AS average_precision,
        count(*) FILTER (score >= 0.5) AS n_flagged,
        count(*) FILTER (score >= 0.5 AND label = 1) AS hits
    FROM ranked
    GROUP BY model_name
)
SELECT
    * EXCLUDE (hits),
    hits / greatest(n_positive, 1) AS recall,
    hits / greatest(n_flagged, 1) AS "precision",
    2 * hits / greatest(n_positive + n_flagged, 1) AS f1
FROM totals
