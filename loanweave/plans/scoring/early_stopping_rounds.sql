WITH RECURSIVE staged AS (
    SELECT struct_pack(fold, tree) AS series, target,
           sum(node_value) OVER (PARTITION BY sk_id_curr, fold ORDER BY tree) AS score
    FROM application_train JOIN {{reached_leaves}} USING (sk_id_curr)
    WHERE split = 'train' AND fold >= 0
), curves AS MATERIALIZED (
    SELECT series.fold, series.tree, unnest(['auc', 'ap']) AS metric, unnest([roc_auc, avg_precision]) AS reached
    FROM {{ranking_metrics(staged)}}
), scan(fold, metric, best_round, best_value, stopped_round) AS (
    SELECT fold, metric, tree, reached, tree FROM curves WHERE tree = 1
    UNION ALL
    SELECT fold, metric, if(reached - best_value > 1e-12, tree, best_round),
           if(reached - best_value > 1e-12, reached, best_value), tree
    FROM scan JOIN curves USING (fold, metric)
    WHERE tree = stopped_round + 1 AND stopped_round < best_round + 50
)
SELECT fold, metric, if(best_value IS NULL, NULL, best_round) AS best_round, best_value,
       if(best_value IS NULL, NULL, stopped_round) AS stopped_round
FROM scan
QUALIFY scan.stopped_round = max(scan.stopped_round) OVER (PARTITION BY fold, metric)
