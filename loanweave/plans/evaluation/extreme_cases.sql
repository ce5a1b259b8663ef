(SELECT 'highest' AS case_kind, sk_id_curr, raw_proba, target
 FROM backtest_scores ORDER BY raw_proba DESC, sk_id_curr LIMIT 1)
UNION ALL
(SELECT 'lowest', sk_id_curr, raw_proba, target
 FROM backtest_scores ORDER BY raw_proba, sk_id_curr LIMIT 1)
