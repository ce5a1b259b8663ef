SELECT table_name, column_name, column_type AS source_type,
       CASE WHEN count(x) = 0 THEN column_type
            WHEN column_type = 'double' THEN if(max(abs(x)) <= 3.4028234663852886e38, 'float', 'double')
            WHEN min(x) >= -128 AND max(x) <= 127 THEN 'tinyint'
            WHEN min(x) >= -32768 AND max(x) <= 32767 THEN 'smallint'
            WHEN min(x) >= -2147483648 AND max(x) <= 2147483647 THEN 'int'
            ELSE 'bigint' END AS narrow_type
FROM {{raw_cells}}
GROUP BY table_name, column_name, column_type
