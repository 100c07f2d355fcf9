-- with: cell_values
SELECT column_name, cell AS key_value, count(*) AS approx_rows,
       (SELECT count(*) FROM extract_rows) AS total_rows
FROM cell_values
WHERE column_name IN ('customer_id', 'product_id', 'order_id', 'city') AND cell IS NOT NULL
GROUP BY column_name, cell
HAVING count(*) * 100 >= (SELECT count(*) FROM extract_rows)
