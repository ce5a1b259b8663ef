WITH tails AS MATERIALIZED {{strongest_target_correlations}}, gaps AS MATERIALIZED {{null_counts}}
SELECT (SELECT sum(n_rows)::BIGINT FROM gaps WHERE place = 1) AS total_rows,
       count(*) AS n_applicants,
       100 * avg(target) AS default_pct,
       (sum(1 - target) // nullif(sum(target), 0))::BIGINT AS imbalance_ratio,
       (SELECT count(*)::INT FROM gaps WHERE table_name = 'application_train' AND missing_pct > 50)
           AS n_sparse_columns,
       (SELECT column_name FROM tails WHERE tail = 'highest' AND tail_rank = 1) AS top_positive_feature,
       (SELECT column_name FROM tails WHERE tail = 'lowest' AND tail_rank = 1) AS top_negative_feature,
       (SELECT mean_credits FROM {{bureau_profile}}) AS credits_per_client,
       (SELECT share_pct FROM {{delinquency_profile}} WHERE measure = 'late') AS late_payment_pct,
       (SELECT count(DISTINCT sk_id_curr) FROM credit_card_balance) AS n_card_clients,
       (SELECT count(DISTINCT sk_id_curr) FROM previous_application) AS n_previous_clients
FROM application_train
