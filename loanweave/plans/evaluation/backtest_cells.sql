-- One row per backtest client and score.
FROM backtest_scores UNPIVOT (score FOR score_name IN (base_proba, alt_proba, auc_proba, raw_proba, live_proba))
