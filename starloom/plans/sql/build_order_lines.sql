-- with: loadable_rows
SELECT row_number() OVER (ORDER BY row_pos) AS line_id,
       order_id, product_id, sales, quantity, discount, profit, shipping_cost
FROM loadable_rows
