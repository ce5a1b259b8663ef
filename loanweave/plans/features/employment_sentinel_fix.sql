WITH repaired AS (
    SELECT split, sk_id_curr, days_employed AS given,
           coalesce(nullif(days_employed, 365243),
                    median(nullif(days_employed, 365243)) OVER (PARTITION BY split)) AS days
    FROM {{applicants}}
)
SELECT split, sk_id_curr, days AS days_employed,
       round_even(-days / 365.25e0 * 10, 0) / 10 AS employed_years,
       (given IS NOT DISTINCT FROM 365243)::INT AS days_employed_anomaly
FROM repaired
