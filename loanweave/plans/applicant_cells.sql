-- A wide table of applicants as one row per applicant and feature.
WITH as_text AS (
    SELECT split, sk_id_curr, target, COLUMNS(* EXCLUDE (split, sk_id_curr, target))::VARCHAR FROM $input
), layout AS (
    SELECT row_number() OVER () AS place, column_name AS feature, column_type = 'VARCHAR' AS is_text
    FROM (DESCRIBE FROM $input)
)
SELECT split, sk_id_curr, target, place, feature, is_text,
       CASE WHEN NOT is_text THEN cell::DOUBLE END AS feature_value,
       CASE WHEN is_text THEN cell END AS feature_text
FROM as_text UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (split, sk_id_curr, target))))
JOIN layout USING (feature)
