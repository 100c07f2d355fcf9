-- The 24 cells, with the missing ones null.
SELECT row_pos,
       CASE WHEN COLUMNS(* EXCLUDE (row_pos, arrived_at)) NOT IN (
                '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
            THEN COLUMNS(* EXCLUDE (row_pos, arrived_at)) END
FROM extract_rows
