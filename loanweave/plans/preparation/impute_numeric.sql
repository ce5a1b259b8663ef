WITH wide AS (
    SELECT *, amt_annuity / nullif(amt_income_total + 1, 0) AS annuity_income_ratio FROM {{applicants}}
), cells AS MATERIALIZED {{applicant_cells(wide)}}
SELECT split, sk_id_curr, feature, feature_value FROM {{imputed_numbers(cells)}} WHERE NOT is_text
