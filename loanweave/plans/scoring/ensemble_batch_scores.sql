SELECT split, sk_id_curr, avg(proba) AS predicted_proba FROM {{model_scores}} WHERE fold >= 0 GROUP BY ALL
