WITH cells AS MATERIALIZED {{application_cells}}
SELECT split, sk_id_curr, feature AS column_name, encoding, feature_value AS code,
       CASE WHEN encoding = 'frequency' THEN (feature_text IS NULL)::INT END AS missing_flag
FROM {{encoded_cells(cells)}}
WHERE is_text
