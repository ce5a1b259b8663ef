WITH history AS (
    SELECT 'bureau' AS table_name, sk_id_curr FROM bureau
    UNION ALL SELECT 'bureau_balance', sk_id_curr
        FROM bureau_balance JOIN (SELECT DISTINCT sk_id_bureau, sk_id_curr FROM bureau) USING (sk_id_bureau)
    UNION ALL SELECT 'previous_application', sk_id_curr FROM previous_application
    UNION ALL SELECT 'installments_payments', sk_id_curr FROM installments_payments
    UNION ALL SELECT 'credit_card_balance', sk_id_curr FROM credit_card_balance
    UNION ALL SELECT 'pos_cash_balance', sk_id_curr FROM pos_cash_balance
), wanted AS (
    SELECT split, sk_id_curr,
           unnest(['bureau', 'bureau_balance', 'previous_application', 'installments_payments',
                   'credit_card_balance', 'pos_cash_balance']) AS table_name
    FROM {{applicants}}
)
SELECT split, table_name,
       count(history.sk_id_curr) AS n_rows,
       count(DISTINCT history.sk_id_curr) AS n_covered,
       count(*) FILTER (history.sk_id_curr IS NULL) AS n_uncovered,
       n_rows / nullif(n_covered, 0) AS rows_per_client
FROM wanted LEFT JOIN history USING (table_name, sk_id_curr)
GROUP BY split, table_name
