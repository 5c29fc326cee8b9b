SELECT
    date_trunc('month', first_purchase_ts)::DATE AS cohort_month,
    count(*) AS n_persons,
    sum(is_repeat)::BIGINT AS n_repeat,
    avg(is_repeat) AS repeat_rate,
    count(*) >= 200 AS is_reported,
    (SELECT avg(is_repeat) FROM first_order_labels) AS overall_rate
FROM first_order_labels
GROUP BY 1
