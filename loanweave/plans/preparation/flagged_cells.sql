-- Applicant cells without the sparse columns, followed by the gap flags.
WITH kept AS (
    FROM $input
    WHERE NOT regexp_matches(feature, '_(mode|medi)$')
      AND feature NOT IN ('nonlivingapartments_avg', 'cc_payment_min_diff', 'cc_amt_payment_mean',
                          'cc_credit_limit_mean', 'cc_sk_dpd_mean', 'cc_sk_dpd_max', 'cc_sk_dpd_def_max',
                          'cc_utilization_max', 'cc_utilization_mean')
)
FROM kept
UNION ALL
SELECT * REPLACE (place + 1000 AS place, regexp_replace(feature, '_avg$', '') || '_missing' AS feature,
                  (feature_value IS NULL)::DOUBLE AS feature_value)
FROM kept
WHERE feature IN ('ext_source_1', 'own_car_age') OR ends_with(feature, '_avg')
