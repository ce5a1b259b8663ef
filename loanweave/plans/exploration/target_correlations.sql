WITH cells AS {{application_cells}}
SELECT feature AS column_name, n_rows, r FROM {{label_correlations(cells)}}
