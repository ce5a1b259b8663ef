WITH by_fold AS (
    SELECT struct_pack(score_name, fold) AS series, target, score
    FROM {{backtest_cells}}
    WHERE score_name <> 'live_proba'
)
SELECT series.score_name, series.fold, n_rows, n_defaults, roc_auc, avg_precision,
       max(roc_auc) OVER model - min(roc_auc) OVER model AS auc_range,
       max(avg_precision) OVER model - min(avg_precision) OVER model AS ap_range,
       stddev_pop(roc_auc) OVER model AS auc_std,
       stddev_pop(avg_precision) OVER model AS ap_std,
       ['acceptable', 'moderate', 'high'][1 + (auc_range > 0.01)::INT + (auc_range > 0.02)::INT] AS fluctuation
FROM {{ranking_metrics(by_fold)}}
WINDOW model AS (PARTITION BY series.score_name)
