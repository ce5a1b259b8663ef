-- ROC AUC by the rank-sum formula, and average precision, for each series of (target, score) rows.
WITH ranked AS (
    SELECT series, target,
           (rank() OVER upwards + count(*) OVER upwards) / 2 AS mid_rank,
           avg(target) OVER (PARTITION BY series ORDER BY score DESC) AS precision_here
    FROM $input
    WINDOW upwards AS (PARTITION BY series ORDER BY score)
)
SELECT series,
       count(*) AS n_rows,
       count(*) FILTER (target = 1) AS n_defaults,
       (sum(mid_rank * target) - n_defaults * (n_defaults + 1) / 2)
           / nullif(n_defaults * (n_rows - n_defaults), 0) AS roc_auc,
       CASE WHEN n_defaults < n_rows THEN avg(precision_here) FILTER (target = 1) END AS avg_precision
FROM ranked
GROUP BY series
