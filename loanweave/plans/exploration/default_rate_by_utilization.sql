WITH holders AS (
    SELECT any_value(target) AS target, avg(amt_balance / nullif(amt_credit_limit_actual + 1, 0)) AS used
    FROM application_train JOIN credit_card_balance USING (sk_id_curr)
    GROUP BY sk_id_curr
)
SELECT band, count(target) AS n_applicants, count(*) FILTER (target = 1) AS n_defaults,
       100 * avg(target) AS default_pct
FROM unnest(['low', 'medium', 'high']) bands(band)
LEFT JOIN holders
       ON band = CASE WHEN used >= 0.7 THEN 'high' WHEN used >= 0.3 THEN 'medium' WHEN used < 0.3 THEN 'low' END
GROUP BY band
