WITH fitted AS (SELECT *, (SELECT line FROM {{calibration_line}} line) AS line FROM backtest_scores)
SELECT sk_id_curr, target, raw_proba,
       1 / (1 + exp(-(line.slope * raw_proba + line.intercept))) AS calibrated_proba, line.slope, line.intercept
FROM fitted
