SELECT
    feature, position, count(x) AS n_filled, min(x) AS min_value, max(x) AS max_value,
    count(DISTINCT x) <= 1 AS is_constant
FROM panel_numbers
WHERE split = 'train'
GROUP BY feature, position
