SELECT split, sk_id_curr,
       amt_credit / nullif(amt_income_total + 1, 0) AS credit_income_ratio,
       amt_annuity / nullif(amt_income_total + 1, 0) AS annuity_income_ratio,
       amt_credit / nullif(amt_annuity + 1, 0) AS credit_term,
       amt_goods_price - amt_credit AS goods_credit_diff,
       amt_income_total / CASE WHEN cnt_children < 1 THEN 1 ELSE cnt_children END AS income_per_child,
       amt_income_total / CASE WHEN cnt_fam_members < 1 THEN 1 ELSE cnt_fam_members END AS income_per_family,
       round_even(-days_birth / 365.25e0 * 10, 0) / 10 AS age_years,
       round_even(-days_employed / 365.25e0 * 10, 0) / 10 AS employed_years,
       round_even(-days_registration / 365.25e0 * 10, 0) / 10 AS registration_years,
       (own_car_age IS NOT NULL)::INT AS has_car
FROM {{applicants}}
