SELECT feature AS column_name,
       min(feature_value) AS min_value,
       count(*) FILTER (feature_value < 0) AS n_negative,
       100 * n_negative / count(*) AS negative_pct,
       n_negative > 0 AS has_negative
FROM {{featured_cells}}
WHERE split = 'train' AND contains(feature, '_ratio')
GROUP BY feature
