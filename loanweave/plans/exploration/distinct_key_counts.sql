SELECT table_name, column_name AS key_name, count(*) AS n_rows, count(DISTINCT cell) AS n_distinct
FROM {{raw_cells}}
WHERE starts_with(column_name, 'sk_id_') AND NOT starts_with(table_name, 'application_')
GROUP BY ALL
