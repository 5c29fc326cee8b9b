-- The month ends whose 90-day label window lies inside the data.
SELECT last_day(month) AS snapshot_date
FROM (
    SELECT
        unnest(generate_series(TIMESTAMP '2017-01-01', max(ts), INTERVAL 1 MONTH)) AS month,
        max(ts) AS data_end
    FROM valid_sales
)
WHERE last_day(month) + INTERVAL 90 DAY <= data_end
