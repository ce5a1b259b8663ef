WITH numbers AS MATERIALIZED {{train_numbers}}, kept AS (
    SELECT column_name AS series, target, x
    FROM numbers JOIN {{clipping_bounds(numbers)}} USING (column_name)
    WHERE x BETWEEN lower_bound AND upper_bound
      AND column_name IN ('amt_income_total', 'amt_credit', 'amt_annuity', 'amt_goods_price',
                          'days_birth', 'days_employed', 'days_registration', 'days_id_publish')
)
SELECT * RENAME (series AS column_name) FROM {{class_histograms(kept)}}
