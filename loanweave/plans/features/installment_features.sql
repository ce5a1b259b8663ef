WITH payments AS (
    SELECT *, amt_payment - amt_instalment AS payment_diff,
           CASE WHEN days_entry_payment < days_instalment THEN 0
                ELSE days_entry_payment - days_instalment END AS dpd
    FROM installments_payments
)
SELECT sk_id_curr,
       count(*) AS inst_payment_count,
       avg(dpd) AS inst_dpd_mean,
       max(dpd) AS inst_dpd_max,
       coalesce(sum(dpd), 0) AS inst_dpd_sum,
       count(*) FILTER (dpd > 0) AS inst_late_count,
       inst_late_count / inst_payment_count AS inst_late_ratio,
       avg(payment_diff) AS inst_payment_diff_mean,
       min(payment_diff) AS inst_payment_diff_min,
       count(*) FILTER (payment_diff < -1) AS inst_underpaid_count,
       inst_underpaid_count / inst_payment_count AS inst_underpaid_ratio,
       avg(amt_payment) AS inst_amt_payment_mean,
       coalesce(sum(amt_payment), 0) AS inst_amt_payment_sum,
       coalesce(sum(amt_instalment), 0) AS inst_amt_instalment_sum,
       inst_amt_payment_sum / greatest(inst_amt_instalment_sum, 1) AS inst_payment_fulfillment
FROM payments
GROUP BY sk_id_curr
