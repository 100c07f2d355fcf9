-- with: loadable_rows
SELECT row_id, order_id, product_id, order_date, sales, quantity
FROM loadable_rows
SEMI JOIN (SELECT * EXCLUDE (row_pos, arrived_at), min(row_pos) AS row_pos FROM extract_rows GROUP BY ALL)
     USING (row_pos)
