SELECT count(*) AS n_rows,
       count(DISTINCT sk_id_curr) AS n_clients,
       n_rows / nullif(n_clients, 0) AS mean_credits,
       (SELECT max(n) FROM (SELECT count(*) AS n FROM bureau GROUP BY sk_id_curr)) AS max_credits,
       count(*) FILTER (credit_day_overdue > 0) AS n_overdue,
       100 * n_overdue / nullif(n_rows, 0) AS overdue_pct,
       avg(credit_day_overdue) FILTER (credit_day_overdue > 0) AS mean_overdue_days,
       max(credit_day_overdue) AS max_overdue_days
FROM bureau
