SELECT feature, avg(splits) AS mean_splits, stddev_pop(splits) AS std_splits,
       if(mean_splits = 0, 0, std_splits / mean_splits) AS variation,
       (row_number() OVER (ORDER BY mean_splits DESC, feature))::INT AS split_rank,
       split_rank <= 20 AND round(variation, 12) > 0.5 AS is_unstable
FROM {{feature_usage}}
GROUP BY feature
