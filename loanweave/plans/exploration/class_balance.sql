SELECT target,
       count(*) AS n_rows,
       100 * count(*) / (SELECT count(*) FROM application_train) AS share_pct,
       (SELECT sum(1 - target) / nullif(sum(target), 0) FROM application_train) AS imbalance_ratio
FROM application_train
GROUP BY target
