SELECT max(ap_mean) FILTER (score_name = 'raw_proba') - max(ap_mean) FILTER (score_name = 'base_proba') AS ap_gain,
       max(auc_mean) FILTER (score_name = 'auc_proba') - max(auc_mean) FILTER (score_name = 'raw_proba') AS auc_loss,
       CASE WHEN ap_gain > 0 AND auc_loss < 0.005 THEN 'ap' ELSE 'auc' END AS selected_study
FROM {{compare_models}}
