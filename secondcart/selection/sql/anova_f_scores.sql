WITH centred AS (
    SELECT
        *,
        avg(x) OVER (PARTITION BY feature) AS overall,
        avg(x) OVER (PARTITION BY feature, is_repeat) AS own
    FROM filled_train_numbers
)
SELECT
    feature,
    avg(x) FILTER (is_repeat = 0) AS mean_negative,
    avg(x) FILTER (is_repeat = 1) AS mean_positive,
    CASE WHEN count(DISTINCT is_repeat) = 2 AND count(*) > 2 THEN
        sum(pow(own - overall, 2)) / nullif(sum(pow(x - own, 2)) / (count(*) - 2), 0)
    END AS f_statistic
FROM centred
GROUP BY feature
