WITH applicants AS (
    SELECT if(target = 1, 'default', 'other') AS client_class, trunc(-days_birth / 365.25e0) AS age_years, amt_credit,
           amt_income_total, amt_credit / nullif(amt_income_total + 1, 0) AS credit_income_ratio,
           (SELECT avg(amt_balance / nullif(amt_credit_limit_actual + 1, 0))
            FROM credit_card_balance WHERE sk_id_curr = train.sk_id_curr) AS card_utilization
    FROM application_train train
), kept AS (
    SELECT measure, client_class, x
    FROM applicants UNPIVOT (x FOR measure IN (COLUMNS(* EXCLUDE client_class)))
    QUALIFY x <= CASE WHEN measure = 'card_utilization' THEN 2
                      WHEN measure LIKE '%income%' THEN quantile_cont(x, 0.95) OVER (PARTITION BY measure)
                      ELSE x END
    UNION ALL
    SELECT 'late_days', 'all', days_entry_payment - days_instalment AS x
    FROM installments_payments WHERE x > 0 AND x <= 120
), bins AS (
    SELECT measure, client_class, count(*) AS n_values,
           min(x) - if(min(x) = max(x), 0.5e0, 0) AS low, max(x) + if(min(x) = max(x), 0.5e0, 0) AS high,
           CASE measure WHEN 'age_years' THEN 40 WHEN 'late_days' THEN 60 ELSE 50 END AS n_bins,
           unnest(range(n_bins))::INT AS bin
    FROM kept
    GROUP BY measure, client_class
)
SELECT measure, client_class, bin, low + bin * ((high - low) / n_bins) AS bin_low, (high - low) / n_bins AS width,
       count(*) FILTER (least(floor(n_bins * (x - low) / (high - low)), n_bins - 1) = bin) AS n_rows,
       n_rows / (n_values * width) AS density
FROM bins JOIN kept USING (measure, client_class)
GROUP BY measure, client_class, bin, low, high, n_bins, n_values
