SELECT
    snapshot_date,
    split,
    count(*) AS n_persons,
    sum(is_repeat)::BIGINT AS n_positive,
    avg(is_repeat) AS repeat_rate
FROM first_buyer_labels
GROUP BY ALL
