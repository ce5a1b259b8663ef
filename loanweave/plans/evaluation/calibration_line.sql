-- The logistic fit of the label on raw_proba, by twenty Newton steps.
WITH RECURSIVE newton(step, slope, intercept) AS (
    SELECT 0, 0e0, 0e0
    UNION ALL
    SELECT step + 1,
           slope + (w * gx - wx * g) / (w * wxx - wx * wx),
           intercept + (wxx * g - wx * gx) / (w * wxx - wx * wx)
    FROM (
        SELECT step, slope, intercept, sum(target - p) AS g, sum((target - p) * x) AS gx,
               sum(p * (1 - p)) AS w, sum(p * (1 - p) * x) AS wx, sum(p * (1 - p) * x * x) AS wxx
        FROM (
            SELECT newton.*, target, raw_proba AS x, 1 / (1 + exp(-(slope * raw_proba + intercept))) AS p
            FROM newton JOIN backtest_scores ON step < 20
        )
        GROUP BY step, slope, intercept
    )
)
SELECT slope, intercept FROM newton WHERE step = 20
