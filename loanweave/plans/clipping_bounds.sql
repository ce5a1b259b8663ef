-- The 1% and 99% quantiles of x per column_name, written so that equal neighbours give exactly their value.
WITH ordered AS (
    SELECT column_name, list(x ORDER BY x) AS xs,
           0.01e0 * (count(*) - 1) + 1 AS low, 0.99e0 * (count(*) - 1) + 1 AS high
    FROM $input
    WHERE isfinite(x)
    GROUP BY column_name
)
SELECT column_name,
       xs[floor(low)::INT] + (xs[ceil(low)::INT] - xs[floor(low)::INT]) * (low - floor(low)) AS lower_bound,
       xs[floor(high)::INT] + (xs[ceil(high)::INT] - xs[floor(high)::INT]) * (high - floor(high)) AS upper_bound
FROM ordered
