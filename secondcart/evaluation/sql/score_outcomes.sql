SELECT
    *,
    EXISTS (
        SELECT 1 FROM dated_purchases p
        WHERE p.customer_unique_id = s.customer_unique_id
            AND ts > snapshot_date::TIMESTAMP AND ts <= snapshot_date + INTERVAL 90 DAY
    )::INTEGER AS label
FROM issued_scores s
