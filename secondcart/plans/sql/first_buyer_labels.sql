SELECT
    customer_unique_id,
    snapshot_date,
    first(order_id ORDER BY ts) AS first_order_id,
    min(ts) AS first_purchase_ts,
    (count(*) > 1)::INTEGER AS is_repeat,
    CASE
        WHEN snapshot_date <= DATE '2017-12-31' THEN 'train'
        WHEN snapshot_date <= DATE '2018-03-31' THEN 'validation'
        ELSE 'backtest'
    END AS split
FROM dated_purchases JOIN observable_cutoffs ON ts <= snapshot_date + INTERVAL 90 DAY
GROUP BY customer_unique_id, snapshot_date
HAVING count(*) FILTER (ts <= snapshot_date::TIMESTAMP) = 1
QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY snapshot_date) = 1
