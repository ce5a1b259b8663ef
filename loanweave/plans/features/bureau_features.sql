SELECT sk_id_curr,
       count(*) AS bureau_credit_count,
       max(credit_day_overdue) AS bureau_overdue_max,
       avg(credit_day_overdue) AS bureau_overdue_mean,
       coalesce(sum(amt_credit_sum), 0) AS bureau_credit_sum_total,
       avg(amt_credit_sum) AS bureau_credit_sum_mean,
       max(amt_credit_sum) AS bureau_credit_sum_max,
       coalesce(sum(amt_credit_sum_debt), 0) AS bureau_debt_sum_total,
       coalesce(sum(amt_credit_sum_overdue), 0) AS bureau_overdue_credit_sum,
       avg(days_credit) AS bureau_days_credit_mean,
       min(days_credit) AS bureau_days_credit_min,
       coalesce(sum(cnt_credit_prolong), 0)::BIGINT AS bureau_prolongation_sum,
       count(*) FILTER (credit_active = 'Active') AS bureau_active_count,
       count(*) FILTER (credit_active = 'Closed') AS bureau_closed_count,
       bureau_active_count / bureau_credit_count AS bureau_active_ratio,
       bureau_debt_sum_total / greatest(bureau_credit_sum_total, 1) AS bureau_debt_credit_ratio,
       coalesce(bureau_overdue_max > 0, false)::INT AS bureau_has_overdue
FROM bureau
GROUP BY sk_id_curr
