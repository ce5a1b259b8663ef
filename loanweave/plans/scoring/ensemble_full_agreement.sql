SELECT count(*) AS n_applicants, avg(ensemble_raw) AS ensemble_mean, avg(full_raw) AS full_mean,
       nullif(corr(ensemble_raw, full_raw), 'NaN'::DOUBLE) AS r
FROM {{new_applicant_scores}}
