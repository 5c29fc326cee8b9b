-- The highest finite score per model, snapshot and person.
SELECT model_name, snapshot_date, customer_unique_id, max(score) AS score
FROM score_log
WHERE isfinite(score)
GROUP BY ALL
