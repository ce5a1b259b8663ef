WITH featured AS MATERIALIZED {{featured_cells}}
SELECT feature,
       coalesce(nullif(regexp_extract(feature, '^(bureau|prev|inst|cc|pos|bb)_', 1), ''), 'application') AS family,
       count(feature_value) AS n_values,
       count(*) - count(feature_value) AS n_missing,
       avg(feature_value) AS mean_value,
       stddev_samp(feature_value) AS std_value,
       min(feature_value) AS min_value,
       quantile_cont(feature_value, 0.25) AS p25,
       quantile_cont(feature_value, 0.5) AS p50,
       quantile_cont(feature_value, 0.75) AS p75,
       max(feature_value) AS max_value,
       any_value(r) AS target_corr
FROM featured JOIN {{label_correlations(featured)}} USING (place, feature)
WHERE split = 'train' AND feature NOT IN (SELECT column_name FROM (DESCRIBE application_train))
GROUP BY feature
