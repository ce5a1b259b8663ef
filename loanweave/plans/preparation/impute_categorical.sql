WITH cells AS MATERIALIZED {{application_cells}}
FROM (SELECT split, sk_id_curr, feature, feature_text FROM {{imputed_text(cells)}})
PIVOT (any_value(feature_text) FOR feature IN (
    'name_contract_type', 'code_gender', 'flag_own_car', 'flag_own_realty', 'name_income_type',
    'name_education_type', 'name_family_status', 'name_housing_type', 'occupation_type', 'employer_sector',
    'apply_weekday', 'fondkapremont_mode', 'housetype_mode', 'wallsmaterial_mode'))
