-- Fifty equal bins of x for every series and label value.
WITH ranges AS (
    SELECT series, target, count(*) AS n_values,
           min(x) - if(min(x) = max(x), 0.5e0, 0) AS low, max(x) + if(min(x) = max(x), 0.5e0, 0) AS high
    FROM $input
    GROUP BY series, target
), bins AS (
    SELECT *, (high - low) / 50 AS width, unnest(range(50))::INT AS bin FROM ranges
)
SELECT series, target, bin, low + bin * width AS bin_low, width,
       count(*) FILTER (least(floor(50 * (x - low) / (high - low)), 49) = bin) AS n_rows,
       n_rows / (n_values * width) AS density
FROM bins JOIN $input USING (series, target)
GROUP BY series, target, bin, low, width, n_values
