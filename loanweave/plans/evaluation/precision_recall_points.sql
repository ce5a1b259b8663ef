SELECT n_flagged, threshold, if(n_flagged = 0, 1, tp / n_flagged) AS precision, coalesce(tpr, 0) AS recall,
       (SELECT avg(target) FROM backtest_scores) AS prevalence
FROM {{roc_curve_points}}
