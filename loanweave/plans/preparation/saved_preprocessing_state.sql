WITH learned AS (
    SELECT DISTINCT feature, if(dropped, 'pruned', 'kept') AS fate,
           fill_number, lower_bound, upper_bound, fill_text, encoding, n_categories
    FROM {{cleaned_cells}}
)
SELECT * REPLACE (coalesce(fate, 'dropped') AS fate)
FROM (SELECT DISTINCT feature FROM {{featured_cells}}) LEFT JOIN learned USING (feature)
