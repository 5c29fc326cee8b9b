-- The varying numeric candidates of the training split, with nulls filled by the median.
SELECT * REPLACE (coalesce(x, median(x) OVER same_feature) AS x)
FROM panel_numbers n
WHERE split = 'train'
WINDOW same_feature AS (PARTITION BY feature)
QUALIFY min(n.x) OVER same_feature < max(n.x) OVER same_feature
