-- Each new applicant's probability under the fold ensemble and under the full model.
SELECT sk_id_curr, avg(proba) FILTER (fold >= 0) AS ensemble_raw, avg(proba) FILTER (fold = -1) AS full_raw
FROM {{model_scores}}
WHERE split = 'test'
GROUP BY sk_id_curr
