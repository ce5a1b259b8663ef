-- Applicant cells with numeric gaps and infinities replaced, and each feature's fill_number.
WITH fills AS (
    SELECT feature,
           if(regexp_matches(feature, '_count|_sum|_ratio|has_|_anomaly'), 0, median(feature_value)) AS fill_number
    FROM $input
    WHERE split = 'train' AND NOT is_text
    GROUP BY feature
), filled AS (
    SELECT * REPLACE (coalesce(feature_value, fill_number) AS feature_value)
    FROM $input LEFT JOIN fills USING (feature)
), finite_medians AS (
    SELECT feature, median(feature_value) AS finite_median
    FROM filled
    WHERE split = 'train' AND isfinite(feature_value)
    GROUP BY feature
)
SELECT * EXCLUDE (finite_median) REPLACE (if(isinf(feature_value), finite_median, feature_value) AS feature_value)
FROM filled LEFT JOIN finite_medians USING (feature)
