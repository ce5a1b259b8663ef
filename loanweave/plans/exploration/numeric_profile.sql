SELECT column_name,
       count(x) AS n_values,
       avg(x) AS mean_value,
       stddev_samp(x) AS std_value,
       min(x) AS min_value,
       quantile_cont(x, 0.01) AS p01,
       quantile_cont(x, 0.05) AS p05,
       quantile_cont(x, 0.25) AS p25,
       quantile_cont(x, 0.50) AS p50,
       quantile_cont(x, 0.75) AS p75,
       quantile_cont(x, 0.95) AS p95,
       quantile_cont(x, 0.99) AS p99,
       max(x) AS max_value,
       p75 - p25 AS iqr,
       max_value - min_value AS value_range,
       CASE WHEN n_values >= 3 THEN if(value_range = 0, 0, skewness(x)) END AS skew
FROM {{train_numbers}}
GROUP BY column_name
