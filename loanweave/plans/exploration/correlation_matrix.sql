WITH cells AS (
    FROM {{application_cells}}
    UNION ALL BY NAME
    SELECT 'train' AS split, sk_id_curr, 0 AS place, 'target' AS feature, false AS is_text, target AS feature_value
    FROM application_train
)
SELECT feature_a AS column_a, feature_b AS column_b, n_rows, r FROM {{pair_correlations(cells)}}
