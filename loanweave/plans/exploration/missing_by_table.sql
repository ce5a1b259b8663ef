SELECT table_name,
       (count(*) FILTER (missing_pct > 0))::INT AS n_affected,
       avg(missing_pct) FILTER (missing_pct > 0) AS mean_missing_pct,
       max(missing_pct) AS max_missing_pct,
       first(column_name ORDER BY missing_count DESC, place) AS worst_column,
       (count(*) FILTER (missing_pct > 50))::INT AS n_high,
       (count(*) FILTER (missing_pct > 20 AND missing_pct <= 50))::INT AS n_medium,
       (count(*) FILTER (missing_pct > 0 AND missing_pct <= 20))::INT AS n_low,
       (count(*) FILTER (missing_pct = 0))::INT AS n_complete
FROM {{null_counts}}
GROUP BY table_name
HAVING n_affected > 0
