WITH featured AS MATERIALIZED {{featured_cells}}, sparse AS (
    SELECT feature, 100 * count(*) FILTER (feature_value IS NULL AND feature_text IS NULL) / count(*) AS missing_pct
    FROM featured
    WHERE split = 'train'
    GROUP BY feature
    HAVING missing_pct > 50
), judged AS (
    SELECT feature AS column_name,
           coalesce(nullif(regexp_extract(feature, '^(bureau|prev|inst|cc|pos|bb)_', 1), ''), 'application')
               AS family,
           missing_pct,
           CASE WHEN n_rows > 100 THEN r END AS target_corr
    FROM sparse LEFT JOIN {{label_correlations(featured)}} USING (feature)
)
SELECT *,
       CASE WHEN abs(target_corr) >= 0.03 THEN 'keep'
            WHEN abs(target_corr) >= 0.01 THEN 'borderline'
            WHEN target_corr IS NOT NULL THEN 'drop' END AS verdict,
       (count(*) OVER kin)::INT AS family_columns,
       avg(missing_pct) OVER kin AS family_missing_pct,
       max(abs(target_corr)) OVER kin AS family_max_abs_corr
FROM judged
WINDOW kin AS (PARTITION BY family)
