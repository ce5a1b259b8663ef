-- Applicant cells with text gaps filled, and each feature's fill_text.
WITH counts AS (
    SELECT feature, feature_text, count(feature_text) AS n FROM $input WHERE split = 'train' AND is_text GROUP BY ALL
), fills AS (
    SELECT feature, coalesce(first(feature_text ORDER BY n DESC, feature_text), 'missing') AS fill_text
    FROM counts
    GROUP BY feature
)
SELECT * REPLACE (coalesce(feature_text, fill_text) AS feature_text) FROM $input LEFT JOIN fills USING (feature)
