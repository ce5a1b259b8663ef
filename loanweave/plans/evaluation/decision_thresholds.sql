WITH sweep AS MATERIALIZED (
    SELECT * EXCLUDE (cost_per_row),
           row_number() OVER (ORDER BY total_cost, step) = 1 AS is_cost_optimal,
           row_number() OVER (ORDER BY f1 DESC, step) = 1 AS is_f1_optimal
    FROM {{cost_sweep}}
), key_thousandths AS (
    SELECT unnest([100, 150, 200, 300, 500]) AS point
    UNION SELECT round((20 + 2 * step) / 10) * 10 FROM sweep WHERE is_cost_optimal OR is_f1_optimal
)
SELECT *, 20 + 2 * step IN (SELECT least(point, 398) FROM key_thousandths) AS is_key_point
FROM sweep
WHERE is_cost_optimal OR is_f1_optimal OR is_key_point
