-- One row per extract row and column.
-- with: extract_cells
SELECT * FROM extract_cells
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_pos))))
