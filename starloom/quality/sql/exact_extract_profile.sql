-- with: cell_values
SELECT column_name, count(*) - count(cell) AS missing_cells, count(cell) AS filled_cells,
       min(length(cell))::INTEGER AS min_length, max(length(cell))::INTEGER AS max_length,
       count(DISTINCT cell) AS distinct_cells
FROM cell_values GROUP BY ALL
