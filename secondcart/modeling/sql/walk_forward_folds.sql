SELECT
    v.snapshot_date AS validation_snapshot,
    (row_number() OVER (ORDER BY v.snapshot_date))::INTEGER AS fold,
    sum(f.n_persons)::BIGINT AS n_fit,
    sum(f.n_positive)::BIGINT AS n_fit_positive,
    v.n_persons AS n_validation,
    v.n_positive AS n_validation_positive
FROM label_drift v JOIN label_drift f ON f.snapshot_date < v.snapshot_date
WHERE v.split = 'train' AND v.n_positive > 0
GROUP BY v.snapshot_date, v.n_persons, v.n_positive
