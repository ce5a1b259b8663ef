WITH months AS (
    SELECT sk_id_curr, months_balance, status,
           coalesce(list_position(['1', '2', '3', '4', '5'], status), 0) AS level
    FROM bureau_balance JOIN (SELECT DISTINCT sk_id_bureau, sk_id_curr FROM bureau) USING (sk_id_bureau)
)
SELECT sk_id_curr,
       count(months_balance) AS bb_month_count,
       avg(level) AS bb_dpd_status_mean,
       max(level) AS bb_dpd_status_max,
       count(*) FILTER (level > 0) AS bb_dpd_any_count,
       bb_dpd_any_count / count(*) AS bb_dpd_any_ratio,
       count(*) FILTER (level >= 3) AS bb_dpd_severe_count,
       bb_dpd_severe_count / count(*) AS bb_dpd_severe_ratio,
       count(*) FILTER (status = '0') / count(*) AS bb_status_0_ratio,
       count(*) FILTER (status = 'C') / count(*) AS bb_status_c_ratio,
       count(*) FILTER (status = 'X') / count(*) AS bb_status_x_ratio
FROM months
GROUP BY sk_id_curr
