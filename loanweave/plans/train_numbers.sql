-- Every numeric cell of the labelled applications; x is null unless the value is finite.
SELECT sk_id_curr, target, place, feature AS column_name,
       CASE WHEN isfinite(feature_value) THEN feature_value END AS x
FROM {{application_cells}}
WHERE split = 'train' AND NOT is_text
