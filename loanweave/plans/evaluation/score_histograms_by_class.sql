WITH variants AS MATERIALIZED (
    FROM {{calibrate_scores}} UNPIVOT (x FOR series IN (raw_proba, calibrated_proba))
)
SELECT * RENAME (series AS score_name) FROM {{class_histograms(variants)}}
