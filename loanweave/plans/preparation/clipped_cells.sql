-- Applicant cells clipped to training quantiles, and the bounds of each feature that is clipped.
WITH learned_from AS (
    SELECT feature AS column_name, feature_value AS x
    FROM $input
    WHERE split = 'train' AND NOT starts_with(feature, 'flag_')
), bounds AS (
    SELECT DISTINCT column_name AS feature, lower_bound, upper_bound
    FROM learned_from JOIN {{clipping_bounds(learned_from)}} USING (column_name)
    WHERE x < lower_bound OR x > upper_bound
)
SELECT * REPLACE (CASE WHEN feature_value < lower_bound THEN lower_bound
                       WHEN feature_value > upper_bound THEN upper_bound
                       ELSE feature_value END AS feature_value)
FROM $input LEFT JOIN bounds USING (feature)
