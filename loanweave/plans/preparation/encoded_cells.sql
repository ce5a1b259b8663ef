-- Applicant cells with each text's code as its value, and each text feature's encoding and n_categories.
WITH sizes AS (
    SELECT feature, count(DISTINCT feature_text) AS n_categories,
           if(n_categories <= 4, 'label', 'frequency') AS encoding
    FROM $input
    WHERE split = 'train' AND is_text
    GROUP BY feature
), codes AS (
    SELECT feature, feature_text,
           row_number() OVER (PARTITION BY feature ORDER BY feature_text) - 1 AS sorted_index,
           count(*) / sum(count(*)) OVER (PARTITION BY feature) AS frequency
    FROM $input
    WHERE split = 'train' AND feature_text IS NOT NULL
    GROUP BY feature, feature_text
)
SELECT * EXCLUDE (sorted_index, frequency)
         REPLACE (CASE encoding WHEN 'label' THEN coalesce(sorted_index, -1)
                                WHEN 'frequency' THEN coalesce(frequency, 0)
                                ELSE feature_value END AS feature_value)
FROM $input LEFT JOIN sizes USING (feature) LEFT JOIN codes USING (feature, feature_text)
