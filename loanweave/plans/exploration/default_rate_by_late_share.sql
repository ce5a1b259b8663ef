WITH clients AS (
    SELECT target, coalesce(inst_late_count, 0) AS late, coalesce(inst_payment_count, 1) AS payments
    FROM application_train LEFT JOIN {{installment_features}} USING (sk_id_curr)
)
SELECT k::INT AS band, count(target) AS n_applicants, count(*) FILTER (target = 1) AS n_defaults,
       100 * avg(target) AS default_pct
FROM range(11) bands(k) LEFT JOIN clients ON 10 * late > (k - 1) * payments AND 10 * late <= k * payments
GROUP BY k
