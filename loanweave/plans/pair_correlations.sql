-- Each pair of numeric features correlated over the training rows in which both are finite.
WITH finite AS (
    SELECT sk_id_curr, place, feature, CASE WHEN isfinite(feature_value) THEN feature_value END AS x
    FROM $input
    WHERE split = 'train' AND NOT is_text
), paired AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.x + 0 * b.x AS x, b.x + 0 * a.x AS y
    FROM finite a JOIN finite b ON a.sk_id_curr = b.sk_id_curr AND a.place < b.place
)
SELECT feature_a, feature_b, count(x) AS n_rows,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM paired
GROUP BY ALL
