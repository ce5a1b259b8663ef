WITH points AS (
    SELECT DISTINCT count(*) OVER flagged AS n_flagged, raw_proba AS threshold,
           (sum(target) OVER flagged)::BIGINT AS tp, (sum(1 - target) OVER flagged)::BIGINT AS fp
    FROM backtest_scores
    WINDOW flagged AS (ORDER BY raw_proba DESC)
    UNION ALL SELECT 0, NULL, 0, 0
)
SELECT *, tp / nullif(max(tp) OVER (), 0) AS tpr, fp / nullif(max(fp) OVER (), 0) AS fpr FROM points
