-- with: loadable_rows
SELECT row_pos, if(order_id IS NULL, 'quarantine', 'lines') AS destination, order_id, product_id,
       order_date, ship_date, sales, quantity, discount, profit, shipping_cost
FROM (SELECT row_pos FROM extract_rows) LEFT JOIN loadable_rows USING (row_pos)
