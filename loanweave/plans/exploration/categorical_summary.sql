WITH counts AS (
    SELECT feature AS column_name, feature_text AS category, count(*) AS n
    FROM {{application_cells}}
    WHERE split = 'train' AND is_text
    GROUP BY ALL
)
SELECT column_name,
       count(category) AS n_distinct,
       100 * sum(if(category IS NULL, n, 0)) / sum(n) AS missing_pct,
       coalesce(first(category ORDER BY n DESC, category) FILTER (category IS NOT NULL), 'N/A') AS top_value,
       coalesce(100 * max(n) FILTER (category IS NOT NULL) / sum(n) FILTER (category IS NOT NULL), 0) AS top_pct,
       if(n_distinct <= 4, 'low', 'high') AS cardinality_class
FROM counts
GROUP BY column_name
