-- For each numeric feature of some applicant cells, whether a collinear partner beats it.
WITH strengths AS MATERIALIZED (
    SELECT feature, abs(r) AS strength FROM {{label_correlations($input)}}
), contests AS MATERIALIZED (
    SELECT feature_a, feature_b,
           CASE WHEN a.strength IS NULL OR b.strength IS NULL THEN feature_b
                WHEN abs(a.strength - b.strength) < 1e-9 OR a.strength < b.strength THEN feature_a
                ELSE feature_b END AS loser
    FROM {{pair_correlations($input)}}
    JOIN strengths a ON a.feature = feature_a
    JOIN strengths b ON b.feature = feature_b
    WHERE abs(r) > 0.95
)
SELECT feature, strength AS abs_target_corr,
       (SELECT count(*)::INT FROM contests WHERE feature IN (feature_a, feature_b)) AS n_partners,
       feature IN (SELECT loser FROM contests) AS dropped
FROM strengths
