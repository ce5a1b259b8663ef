WITH cells AS {{application_cells}}
FROM {{pair_correlations(cells)}} WHERE abs(r) > 0.95
