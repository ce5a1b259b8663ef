WITH kept AS (
    SELECT 'delay' AS series, target, coalesce(inst_dpd_mean, 0) AS x
    FROM application_train LEFT JOIN {{installment_features}} USING (sk_id_curr)
    WHERE x <= 30
)
SELECT * EXCLUDE (series) RENAME (n_rows AS n_applicants) FROM {{class_histograms(kept)}}
