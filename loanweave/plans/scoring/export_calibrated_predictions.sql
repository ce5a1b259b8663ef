WITH fitted AS (SELECT *, (SELECT line FROM {{calibration_line}} line) AS line FROM {{new_applicant_scores}})
SELECT sk_id_curr,
       ensemble_raw, 1 / (1 + exp(-(line.slope * ensemble_raw + line.intercept))) AS ensemble_calibrated,
       full_raw, 1 / (1 + exp(-(line.slope * full_raw + line.intercept))) AS full_calibrated
FROM fitted
