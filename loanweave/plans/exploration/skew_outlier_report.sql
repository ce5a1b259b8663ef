WITH numbers AS MATERIALIZED {{train_numbers}}, clipped AS (
    SELECT *, CASE WHEN x IS NULL OR starts_with(column_name, 'flag_') THEN x
                   ELSE least(greatest(x, lower_bound), upper_bound) END AS y
    FROM numbers LEFT JOIN {{clipping_bounds(numbers)}} USING (column_name)
), measured AS (
    SELECT column_name,
           CASE WHEN count(x) >= 3 THEN if(min(x) = max(x), 0, skewness(x)) END AS skew_before,
           CASE WHEN count(y) >= 3 THEN if(min(y) = max(y), 0, skewness(y)) END AS skew_after,
           coalesce(bool_or(x > 10 * upper_bound), false) AS is_extreme
    FROM clipped
    GROUP BY column_name
)
SELECT column_name,
       skew_before,
       ['low', 'moderate', 'high'][1 + (abs(skew_before) > 2)::INT + (abs(skew_before) > 5)::INT] AS grade_before,
       is_extreme,
       skew_after,
       ['low', 'moderate', 'high'][1 + (abs(skew_after) > 2)::INT + (abs(skew_after) > 5)::INT] AS grade_after
FROM measured
