SELECT table_name,
       max(counts.n_rows) AS n_rows,
       count(*)::INT AS n_columns,
       (count(*) FILTER (column_type <> 'string'))::INT AS n_numeric,
       (count(*) FILTER (column_type = 'string'))::INT AS n_text,
       sum(missing_count)::BIGINT AS missing_cells,
       avg(counts.missing_pct) AS missing_pct
FROM {{null_counts}} counts
GROUP BY table_name
