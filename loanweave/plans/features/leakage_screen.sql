WITH featured AS {{featured_cells}}
SELECT feature,
       abs(r) AS abs_target_corr,
       (row_number() OVER (ORDER BY round(abs(r), 9) DESC NULLS LAST, feature))::INT AS corr_rank,
       coalesce(abs(r) > 0.95, false) AS is_leak
FROM {{label_correlations(featured)}}
