-- with: loadable_rows
WITH cells AS (
    SELECT row_pos, measure, cell FROM extract_cells
    UNPIVOT INCLUDE NULLS (cell FOR measure IN (sales, quantity, discount, profit, shipping_cost))
), numbers AS (
    SELECT row_pos, measure, number FROM parsed_rows
    UNPIVOT INCLUDE NULLS (number FOR measure IN (sales, quantity, discount, profit, shipping_cost))
)
SELECT market, measure, count(*) AS row_count, count(*) - count(cell) AS missing_cells,
       count(cell) - count(number) AS unreadable_cells,
       (count(*) - count(number)) / count(*) AS defaulted_share,
       arg_min(cell, row_pos) FILTER (cell IS NOT NULL AND number IS NULL) AS first_unreadable
FROM loadable_rows JOIN cells USING (row_pos) JOIN numbers USING (row_pos, measure)
GROUP BY ALL
