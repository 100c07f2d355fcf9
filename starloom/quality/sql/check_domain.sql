-- with: dated_offences
WITH raw AS (
    SELECT row_pos, column_name, cell FROM extract_cells
    UNPIVOT (cell FOR column_name IN (sales, quantity, discount, profit, shipping_cost))
)
SELECT row_pos, column_name, if(max_length IS NULL, 'out_of_range', 'too_long') AS problem,
       coalesce(value, raw.cell) AS cell, max_length
FROM dated_offences LEFT JOIN raw USING (row_pos, column_name)
WHERE kind = 'over_limit'
