WITH errors AS (
    SELECT score_name, avg(pow(score - target, 2)) AS brier, avg(target) * (1 - avg(target)) AS naive_brier,
           1 - brier / nullif(naive_brier, 0) AS brier_skill
    FROM {{backtest_cells}}
    GROUP BY score_name
), curves AS (
    SELECT score_name, min(ratio) AS min_ratio, max(ratio) AS max_ratio,
           avg(abs(observed_rate - mean_score)) AS mean_abs_gap
    FROM (SELECT *, observed_rate / if(mean_score = 0, 1e-10, mean_score) AS ratio FROM {{calibration_bins}})
    GROUP BY score_name
)
SELECT *, CASE WHEN max_ratio < 2 AND min_ratio > 0.5 THEN 'GOOD'
               WHEN max_ratio < 3 THEN 'MODERATE' ELSE 'POOR' END AS grade
FROM errors JOIN curves USING (score_name)
