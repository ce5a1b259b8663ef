WITH chosen AS (
    SELECT column_name FROM {{strongest_target_correlations}} WHERE tail_rank <= if(tail = 'highest', 8, 7)
    UNION SELECT 'target'
)
FROM {{correlation_matrix}}
WHERE column_a IN (FROM chosen) AND column_b IN (FROM chosen)
