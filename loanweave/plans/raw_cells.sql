-- Every cell of the eight raw tables, with its column's place and type.
WITH cells AS (
    FROM {{text_cells(application_train)}}
    UNION ALL FROM {{text_cells(application_test)}}
    UNION ALL FROM {{text_cells(bureau)}}
    UNION ALL FROM {{text_cells(bureau_balance)}}
    UNION ALL FROM {{text_cells(previous_application)}}
    UNION ALL FROM {{text_cells(installments_payments)}}
    UNION ALL FROM {{text_cells(credit_card_balance)}}
    UNION ALL FROM {{text_cells(pos_cash_balance)}}
)
SELECT table_name, column_name, ordinal_position AS place, cell,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END
           AS column_type,
       CASE WHEN data_type <> 'VARCHAR' THEN cell::DOUBLE END AS x
FROM cells JOIN information_schema.columns USING (table_name, column_name)
