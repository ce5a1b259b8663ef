WITH cells AS {{application_cells}}, tails AS (
    SELECT *, unnest(['highest', 'lowest']) AS tail FROM {{label_correlations(cells)}} WHERE r IS NOT NULL
)
SELECT tail,
       (row_number() OVER (PARTITION BY tail ORDER BY round(if(tail = 'lowest', r, -r), 9), feature))::INT
           AS tail_rank,
       feature AS column_name, n_rows, r
FROM tails
QUALIFY tail_rank <= 15
