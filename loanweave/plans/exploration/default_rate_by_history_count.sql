WITH clients AS (
    SELECT any_value(target) AS target, count(*) AS n
    FROM application_train JOIN previous_application USING (sk_id_curr)
    GROUP BY sk_id_curr
)
SELECT band_low, band_high, count(target) AS n_applicants, count(*) FILTER (target = 1) AS n_defaults,
       100 * avg(target) AS default_pct
FROM (VALUES (0, 1), (1, 3), (3, 5), (5, 10), (10, 50)) bands(band_low, band_high)
LEFT JOIN clients ON n > band_low AND n <= band_high
GROUP BY ALL
