-- Each applicant's margin and probability under each stored model.
SELECT split, sk_id_curr, fold, sum(node_value) AS margin, 1 / (1 + exp(-margin)) AS proba
FROM {{reached_leaves}}
GROUP BY split, sk_id_curr, fold
