WITH statuses AS (
    SELECT 'bureau' AS table_name, credit_active AS status_value FROM bureau
    UNION ALL SELECT 'bureau_balance', status FROM bureau_balance
    UNION ALL SELECT 'previous_application', name_contract_status FROM previous_application
), counts AS (
    SELECT table_name, status_value, count(*) AS n_rows,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share_pct
    FROM statuses
    GROUP BY table_name, status_value
)
SELECT *, (row_number() OVER (PARTITION BY table_name ORDER BY n_rows DESC, status_value))::INT AS value_rank
FROM counts
WHERE status_value IS NOT NULL
