SELECT table_name, column_name, column_type, missing_count, missing_pct,
       (row_number() OVER (PARTITION BY table_name ORDER BY missing_count DESC, place))::INT AS missing_rank
FROM {{null_counts}}
WHERE missing_count > 0
