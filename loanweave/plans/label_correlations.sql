-- Each numeric feature's correlation with the label over its finite training values.
WITH finite AS (
    SELECT place, feature, target, CASE WHEN isfinite(feature_value) THEN feature_value END AS x
    FROM $input
    WHERE split = 'train' AND NOT is_text
)
SELECT place, feature, count(x) AS n_rows,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT target) FILTER (x IS NOT NULL) > 1
            THEN corr(x, target) END AS r
FROM finite
GROUP BY ALL
