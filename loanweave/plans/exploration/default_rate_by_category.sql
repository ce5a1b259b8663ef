SELECT feature AS column_name, feature_text AS category,
       count(*) AS n_applicants,
       count(*) FILTER (target = 1) AS n_defaults,
       100 * n_defaults / n_applicants AS default_pct,
       row_number() OVER (PARTITION BY feature ORDER BY default_pct DESC, feature_text) = 1 AS is_riskiest
FROM {{application_cells}}
WHERE split = 'train' AND feature_text IS NOT NULL
  AND feature IN ('name_contract_type', 'code_gender', 'flag_own_car', 'flag_own_realty', 'name_income_type',
                  'name_education_type', 'name_family_status', 'name_housing_type', 'occupation_type')
GROUP BY feature, feature_text
HAVING count(*) >= 50
