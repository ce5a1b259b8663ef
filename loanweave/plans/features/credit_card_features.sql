WITH statements AS (
    SELECT *, amt_balance / CASE WHEN amt_credit_limit_actual < 1 THEN 1
                                 ELSE amt_credit_limit_actual END AS utilization
    FROM credit_card_balance
)
SELECT sk_id_curr,
       count(months_balance) AS cc_month_count,
       avg(utilization) AS cc_utilization_mean,
       max(utilization) AS cc_utilization_max,
       avg(amt_balance) AS cc_balance_mean,
       max(amt_balance) AS cc_balance_max,
       avg(amt_credit_limit_actual) AS cc_credit_limit_mean,
       avg(amt_payment_current) AS cc_amt_payment_mean,
       avg(amt_inst_min_regularity) AS cc_min_payment_mean,
       avg(cnt_drawings_current) AS cc_drawings_mean,
       max(sk_dpd) AS cc_sk_dpd_max,
       avg(sk_dpd) AS cc_sk_dpd_mean,
       max(sk_dpd_def) AS cc_sk_dpd_def_max,
       cc_amt_payment_mean - cc_min_payment_mean AS cc_payment_min_diff,
       coalesce(cc_sk_dpd_max > 0, false)::INT AS cc_has_dpd
FROM statements
GROUP BY sk_id_curr
