WITH bands AS (SELECT low::INT AS band_low, (low + 5)::INT AS band_high FROM range(20, 70, 5) t(low)),
     ages AS (SELECT target, trunc(-days_birth / 365.25e0) AS age FROM application_train)
SELECT band_low, band_high, count(target) AS n_applicants, count(*) FILTER (target = 1) AS n_defaults,
       100 * avg(target) AS default_pct
FROM bands LEFT JOIN ages ON age > band_low AND age <= band_high
GROUP BY ALL
