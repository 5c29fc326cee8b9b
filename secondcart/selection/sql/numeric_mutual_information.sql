WITH binned AS (
    SELECT
        feature,
        is_repeat,
        10 * (
            2 * (rank() OVER (PARTITION BY feature ORDER BY round(x, 6)) - 1)
            + count(*) OVER (PARTITION BY feature, round(x, 6))
        ) // (2 * count(*) OVER (PARTITION BY feature)) AS bin
    FROM filled_train_numbers
),
cells AS (
    SELECT feature, bin, is_repeat, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS p
    FROM binned
    GROUP BY feature, bin, is_repeat
),
terms AS (
    SELECT
        feature,
        bin,
        p * ln(
            p / sum(p) OVER (PARTITION BY feature, bin)
            / sum(p) OVER (PARTITION BY feature, is_repeat)
        ) AS term
    FROM cells
)
SELECT
    feature,
    count(DISTINCT bin)::INTEGER AS n_bins,
    if(sum(term) < 1e-12, 0, sum(term)) AS mutual_information
FROM terms
GROUP BY feature
