SELECT sk_id_curr,
       count(*) AS prev_app_count,
       avg(amt_application) AS prev_amt_application_mean,
       max(amt_application) AS prev_amt_application_max,
       avg(amt_credit) AS prev_amt_credit_mean,
       max(amt_credit) AS prev_amt_credit_max,
       avg(amt_down_payment) AS prev_amt_down_payment_mean,
       avg(days_decision) AS prev_days_decision_mean,
       min(days_decision) AS prev_days_decision_min,
       avg(cnt_payment) AS prev_cnt_payment_mean,
       count(*) FILTER (name_contract_status = 'Approved') AS prev_approved_count,
       count(*) FILTER (name_contract_status = 'Refused') AS prev_refused_count,
       count(*) FILTER (name_contract_type = 'Cash loans') / count(*) AS prev_cash_loan_ratio,
       prev_approved_count / prev_app_count AS prev_approval_rate,
       prev_amt_application_mean - prev_amt_credit_mean AS prev_app_credit_diff_mean
FROM previous_application
GROUP BY sk_id_curr
