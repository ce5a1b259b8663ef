SELECT days_employed_anomaly AS is_placeholder,
       count(*) AS n_rows,
       100 * count(*) / (SELECT count(*) FROM application_train) AS share_pct,
       avg(target) AS default_rate,
       min(raw.days_employed) AS min_before,
       max(raw.days_employed) AS max_before,
       min(repaired.days_employed) AS min_after,
       max(repaired.days_employed) AS max_after
FROM application_train raw JOIN {{employment_sentinel_fix}} repaired USING (sk_id_curr)
WHERE split = 'train'
GROUP BY days_employed_anomaly
