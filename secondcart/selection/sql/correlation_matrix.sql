SELECT
    a.feature AS feature_a,
    b.feature AS feature_b,
    corr(a.x, b.x) AS correlation,
    abs(corr(a.x, b.x)) > 0.9 AS is_high
FROM filled_train_numbers a
JOIN filled_train_numbers b
    ON a.customer_unique_id = b.customer_unique_id AND a.position < b.position
GROUP BY ALL
