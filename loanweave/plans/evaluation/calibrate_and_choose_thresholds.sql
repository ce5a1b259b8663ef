WITH calibrated AS MATERIALIZED {{calibrate_scores}}, tried AS (
    SELECT target, calibrated_proba AS score, unnest(range(20, 400, 2)) / 1000 AS threshold FROM calibrated
), sweep AS (
    SELECT unnest(['cost', 'f1']) AS objective,
           (SELECT any_value(slope) FROM calibrated) AS slope,
           (SELECT any_value(intercept) FROM calibrated) AS intercept,
           *, 10 * fn + fp AS total_cost
    FROM {{decision_outcomes(tried)}}
)
FROM sweep
QUALIFY row_number() OVER (PARTITION BY objective ORDER BY if(objective = 'cost', total_cost, -f1), threshold) = 1
