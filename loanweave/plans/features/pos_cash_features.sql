SELECT sk_id_curr,
       count(months_balance) AS pos_month_count,
       max(sk_dpd) AS pos_sk_dpd_max,
       avg(sk_dpd) AS pos_sk_dpd_mean,
       max(sk_dpd_def) AS pos_sk_dpd_def_max,
       avg(cnt_instalment) AS pos_cnt_instalment_mean,
       avg(cnt_instalment_future) AS pos_cnt_instalment_future_mean,
       count(*) FILTER (name_contract_status = 'Completed') AS pos_completed_count,
       count(*) FILTER (name_contract_status = 'Active') AS pos_active_count,
       coalesce(pos_sk_dpd_max > 0, false)::INT AS pos_has_dpd,
       pos_completed_count / greatest(pos_month_count, 1) AS pos_completed_ratio,
       pos_cnt_instalment_future_mean
           / CASE WHEN pos_cnt_instalment_mean < 1 THEN 1 ELSE pos_cnt_instalment_mean END AS pos_remaining_ratio
FROM pos_cash_balance
GROUP BY sk_id_curr
