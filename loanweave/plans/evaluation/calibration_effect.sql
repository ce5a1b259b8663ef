WITH variants AS MATERIALIZED (
    SELECT target, unnest(['raw', 'calibrated']) AS series, unnest([raw_proba, calibrated_proba]) AS score
    FROM {{calibrate_scores}}
)
SELECT series AS variant, avg(pow(score - target, 2)) AS brier,
       1 - brier / nullif(var_pop(target), 0) AS brier_skill, roc_auc, avg_precision
FROM variants JOIN {{ranking_metrics(variants)}} USING (series)
GROUP BY series, roc_auc, avg_precision
