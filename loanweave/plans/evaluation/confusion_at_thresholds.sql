WITH tried AS (
    SELECT target, base_proba AS score, unnest([50, 30, 20, 15, 10]) / 100 AS threshold FROM backtest_scores
)
SELECT round(threshold * 100)::INT AS threshold_pct, * EXCLUDE (threshold) FROM {{decision_outcomes(tried)}}
