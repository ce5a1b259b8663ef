-- Splits and gain of every stored feature in each of the five fold models.
WITH wanted AS (
    SELECT feature, unnest(range(5)) AS fold FROM (SELECT DISTINCT feature FROM model_nodes WHERE feature IS NOT NULL)
)
SELECT feature, fold, count(node) AS splits, coalesce(sum(gain), 0) AS gain
FROM wanted LEFT JOIN model_nodes USING (feature, fold)
GROUP BY feature, fold
