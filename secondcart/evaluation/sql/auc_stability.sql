WITH ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM score_outcomes
    WINDOW rising AS (PARTITION BY model_name, snapshot_date ORDER BY score)
),
months AS (
    SELECT
        model_name,
        snapshot_date,
        count(*) AS n,
        avg(label) AS base_rate,
        (avg(mid_rank) FILTER (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0) AS auc
    FROM ranked
    GROUP BY ALL
)
SELECT *, avg(auc) OVER model AS mean_auc, stddev_samp(auc) OVER model AS auc_std
FROM months
WINDOW model AS (PARTITION BY model_name)
