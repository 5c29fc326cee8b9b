SELECT
    model_name,
    row_number() OVER contacted AS position,
    snapshot_date,
    customer_unique_id,
    position / count(*) OVER (PARTITION BY model_name) AS share_contacted,
    (sum(label) OVER contacted)::BIGINT AS n_captured,
    n_captured / greatest(sum(label) OVER (PARTITION BY model_name), 1) AS gain
FROM score_outcomes
WINDOW contacted AS (PARTITION BY model_name ORDER BY score DESC, customer_unique_id, snapshot_date)
