WITH cells AS MATERIALIZED {{application_cells}}
SELECT split, sk_id_curr, feature, feature_value
FROM {{clipped_cells(cells)}}
WHERE NOT is_text AND NOT starts_with(feature, 'flag_')
