WITH judged AS (
    SELECT unnest(['late', 'serious', 'critical', 'underpaid']) AS measure,
           unnest([delay > 0, delay > 30, delay > 90, amt_instalment > amt_payment]) AS met
    FROM (SELECT *, days_entry_payment - days_instalment AS delay FROM installments_payments)
)
SELECT measure, count(*) FILTER (met) AS n_rows, 100 * n_rows / count(*) AS share_pct
FROM judged
GROUP BY measure
