WITH pooled AS (
    SELECT score_name AS series, target, score FROM {{backtest_cells}}
), models AS (
    SELECT score_name, avg(roc_auc) AS auc_mean, stddev_pop(roc_auc) AS auc_std,
           avg(avg_precision) AS ap_mean, stddev_pop(avg_precision) AS ap_std
    FROM {{fold_stability}}
    GROUP BY score_name
)
SELECT models.*, roc_auc AS pooled_auc, avg_precision AS pooled_ap,
       10000 * (auc_mean - (SELECT auc_mean FROM models WHERE score_name = 'base_proba')) AS gain_bps,
       auc_mean IS NOT NULL AND 1 = row_number() OVER (
           ORDER BY auc_mean DESC, list_position(['base_proba', 'alt_proba', 'auc_proba', 'raw_proba'], score_name)
       ) AS is_best
FROM models JOIN {{ranking_metrics(pooled)}} ON series = score_name
