WITH cells AS MATERIALIZED {{application_cells}}
FROM {{collinearity_verdicts(cells)}}
