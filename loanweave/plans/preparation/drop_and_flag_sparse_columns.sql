WITH cells AS {{application_cells}}
SELECT * EXCLUDE (place, is_text) FROM {{flagged_cells(cells)}}
