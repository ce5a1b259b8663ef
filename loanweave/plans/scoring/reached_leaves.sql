-- The value of the leaf that each applicant reaches in each tree of each stored model.
WITH RECURSIVE inputs AS MATERIALIZED {{application_cells}}, walk AS (
    SELECT split, sk_id_curr, unnest(roots, recursive := true)
    FROM (
        SELECT *, (SELECT list(struct_pack(fold, tree, node)) FROM model_nodes WHERE node = 1) AS roots
        FROM {{applicants}}
    )
    UNION ALL
    SELECT split, sk_id_curr, fold, tree, 2 * node + if(coalesce(feature_value <= threshold, missing_left), 0, 1)
    FROM walk JOIN model_nodes USING (fold, tree, node) JOIN inputs USING (split, sk_id_curr, feature)
)
SELECT split, sk_id_curr, fold, tree, node_value
FROM walk JOIN model_nodes USING (fold, tree, node)
WHERE feature IS NULL
