-- The featured cells after every cleaning step, with what each step learned and whether pruning drops them.
WITH featured AS MATERIALIZED {{featured_cells}},
     after_flags AS MATERIALIZED {{flagged_cells(featured)}},
     after_numbers AS MATERIALIZED {{imputed_numbers(after_flags)}},
     after_text AS MATERIALIZED {{imputed_text(after_numbers)}},
     after_clipping AS MATERIALIZED {{clipped_cells(after_text)}},
     after_encoding AS MATERIALIZED {{encoded_cells(after_clipping)}},
     cleaned AS MATERIALIZED (
         SELECT * REPLACE (false AS is_text) FROM after_encoding
         UNION ALL BY NAME
         SELECT split, sk_id_curr, target, place + 2000 AS place, feature || '_missing' AS feature,
                false AS is_text, 0 AS feature_value
         FROM after_encoding
         WHERE encoding = 'frequency'
     )
FROM cleaned JOIN {{collinearity_verdicts(cleaned)}} USING (feature)
