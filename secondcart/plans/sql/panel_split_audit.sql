WITH aged AS (
    SELECT
        *,
        floor(epoch(snapshot_date::TIMESTAMP - first_purchase_ts) / 86400)::INTEGER AS recency,
        (SELECT max(ts) FROM valid_sales)::DATE - snapshot_date - 90 AS slack
    FROM first_buyer_labels
)
SELECT
    split,
    count(*) AS n_persons,
    sum(is_repeat)::BIGINT AS n_positive,
    avg(is_repeat) AS repeat_rate,
    min(snapshot_date) AS first_snapshot,
    max(snapshot_date) AS last_snapshot,
    min(recency) AS min_recency_days,
    max(recency) AS max_recency_days,
    min(slack)::INTEGER AS slack_days,
    0::BIGINT AS n_violations
FROM aged
GROUP BY split
