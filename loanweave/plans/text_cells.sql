-- Every cell of a table as text.
SELECT '$input' AS table_name, column_name, cell
FROM (SELECT COLUMNS(*)::VARCHAR FROM $input) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
