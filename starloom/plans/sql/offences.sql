-- One row per extract row and column that keeps it out of the warehouse.
-- with: stored_rows, cell_rules
SELECT row_pos, place, column_name, value, max_length,
       CASE WHEN value IS NULL THEN if_null
            WHEN length(value) > max_length THEN 'over_limit' END AS kind
FROM (SELECT row_pos, COLUMNS(* EXCLUDE (row_pos))::VARCHAR FROM stored_rows)
     UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_pos))))
JOIN cell_rules USING (column_name)
WHERE kind IS NOT NULL
