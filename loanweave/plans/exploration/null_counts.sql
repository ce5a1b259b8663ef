-- Rows and nulls of every raw column.
SELECT table_name, column_name, place, column_type,
       count(*) AS n_rows,
       count(*) - count(cell) AS missing_count,
       100 * missing_count / n_rows AS missing_pct
FROM {{raw_cells}}
GROUP BY table_name, column_name, place, column_type
