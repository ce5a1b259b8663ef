WITH numbers AS MATERIALIZED {{train_numbers}}
SELECT column_name, lower_bound, upper_bound,
       count(*) FILTER (x < lower_bound) AS n_below,
       count(*) FILTER (x > upper_bound) AS n_above,
       min(x) AS min_before,
       max(x) AS max_before,
       abs(max_before) > 3 * abs(upper_bound) OR abs(min_before) > 3 * abs(lower_bound) AS is_significant
FROM numbers JOIN {{clipping_bounds(numbers)}} USING (column_name)
WHERE NOT starts_with(column_name, 'flag_')
GROUP BY column_name, lower_bound, upper_bound
HAVING n_below + n_above > 0
