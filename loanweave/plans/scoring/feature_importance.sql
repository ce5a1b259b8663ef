WITH ranked AS (
    SELECT feature, avg(splits) AS mean_splits, avg(gain) AS mean_gain,
           (row_number() OVER (ORDER BY mean_splits DESC, feature))::INT AS split_rank,
           (row_number() OVER (ORDER BY mean_gain DESC, feature))::INT AS gain_rank
    FROM {{feature_usage}}
    GROUP BY feature
), shares AS (
    SELECT *, 100 * sum(mean_splits) OVER (ORDER BY split_rank) / sum(mean_splits) OVER () AS cumulative_split_pct
    FROM ranked
)
SELECT *, CASE WHEN min(cumulative_split_pct) OVER () > 50 THEN 'leak_risk'
               WHEN min(cumulative_split_pct) OVER () > 30 THEN 'review' ELSE 'healthy' END AS dominance
FROM shares
