WITH points AS (
    SELECT DISTINCT
        model_name,
        dense_rank() OVER falling AS point,
        score AS threshold,
        (sum(label) OVER falling)::BIGINT AS true_positives,
        (sum(1 - label) OVER falling)::BIGINT AS false_positives
    FROM score_outcomes
    WINDOW falling AS (PARTITION BY model_name ORDER BY score DESC)
    UNION
    SELECT model_name, 0, NULL, 0, 0 FROM score_outcomes
)
SELECT
    *,
    true_positives / nullif(max(true_positives) OVER (PARTITION BY model_name), 0) AS tpr,
    false_positives / nullif(max(false_positives) OVER (PARTITION BY model_name), 0) AS fpr
FROM points
