WITH derived AS (
    SELECT feature, v
    FROM (FROM {{application_features}} WHERE split = 'train')
    UNPIVOT (v FOR feature IN (credit_income_ratio, annuity_income_ratio, credit_term, income_per_family,
                               age_years, employed_years))
), capped AS (
    SELECT feature, least(v, quantile_cont(v, 0.99) OVER (PARTITION BY feature)) AS v FROM derived
), shapes AS (
    SELECT feature, min(v) AS low, max(v) AS high, stddev_samp(v) * pow(count(*), -0.2) AS h
    FROM capped
    GROUP BY feature
    HAVING low < high
), grid AS (
    SELECT *, low + point * (high - low) / 199 AS x FROM (SELECT *, unnest(range(200))::INT AS point FROM shapes)
)
SELECT feature, point, x, avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
FROM grid JOIN capped USING (feature)
GROUP BY ALL
