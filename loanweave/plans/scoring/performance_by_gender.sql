WITH scored AS MATERIALIZED (
    SELECT code_gender AS series, target, proba AS score, (proba >= 0.5)::INT AS flagged
    FROM application_train JOIN {{model_scores}} USING (sk_id_curr)
    WHERE split = 'train' AND fold = -1
)
SELECT series AS code_gender, count(*) AS n_applicants, avg(target) AS default_rate, avg(score) AS mean_proba,
       avg(flagged) AS flagged_rate, avg(flagged) FILTER (target = 1) AS recall,
       avg(flagged) FILTER (target = 0) AS false_alarm_rate, any_value(roc_auc) AS roc_auc
FROM scored JOIN {{ranking_metrics(scored)}} USING (series)
GROUP BY series
