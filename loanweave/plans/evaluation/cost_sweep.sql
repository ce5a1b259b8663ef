WITH tried AS (
    SELECT target, live_proba AS score, unnest(range(20, 400, 2)) / 1000 AS threshold FROM backtest_scores
)
SELECT round(threshold * 500 - 10)::INT AS step, *, 10 * fn + fp AS total_cost,
       total_cost / (tp + fp + fn + tn) AS cost_per_row
FROM {{decision_outcomes(tried)}}
