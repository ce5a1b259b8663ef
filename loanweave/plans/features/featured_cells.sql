-- The feature matrix as one row per applicant and feature, after the zero fill.
WITH wide AS MATERIALIZED (
    SELECT raw.* REPLACE (repaired.days_employed AS days_employed),
           derived.* EXCLUDE (split, sk_id_curr) REPLACE (repaired.employed_years AS employed_years),
           repaired.days_employed_anomaly,
           credits.* EXCLUDE (sk_id_curr), earlier.* EXCLUDE (sk_id_curr), payments.* EXCLUDE (sk_id_curr),
           cards.* EXCLUDE (sk_id_curr), loans.* EXCLUDE (sk_id_curr), months.* EXCLUDE (sk_id_curr)
    FROM {{applicants}} raw
    JOIN {{application_features}} derived USING (split, sk_id_curr)
    JOIN {{employment_sentinel_fix}} repaired USING (split, sk_id_curr)
    LEFT JOIN {{bureau_features}} credits USING (sk_id_curr)
    LEFT JOIN {{previous_application_features}} earlier USING (sk_id_curr)
    LEFT JOIN {{installment_features}} payments USING (sk_id_curr)
    LEFT JOIN {{credit_card_features}} cards USING (sk_id_curr)
    LEFT JOIN {{pos_cash_features}} loans USING (sk_id_curr)
    LEFT JOIN {{bureau_balance_features}} months USING (sk_id_curr)
)
SELECT * REPLACE (
    CASE WHEN regexp_matches(feature, '^(bureau|prev|inst|cc|pos|bb)_.*(count|has_|sum)')
              OR regexp_matches(feature, '^(inst|pos|bb)_.*ratio')
              OR feature = 'prev_approval_rate'
         THEN coalesce(feature_value, 0) ELSE feature_value END AS feature_value)
FROM {{applicant_cells(wide)}}
