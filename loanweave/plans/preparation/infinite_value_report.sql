SELECT feature AS column_name, count(*) FILTER (isinf(feature_value)) AS n_infinite
FROM {{application_cells}}
WHERE split = 'train' AND NOT is_text
GROUP BY feature
