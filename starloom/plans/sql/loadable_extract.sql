-- with: loadable_rows
SELECT row_pos, arrived_at, row_id, order_id, order_date, ship_date, ship_mode, customer_id,
       customer_name, segment, city, state, country, postal_code, region, market, product_id,
       category, sub_category, product_name, sales, quantity, discount, profit, shipping_cost,
       order_priority, supplier_name
FROM loadable_rows JOIN (SELECT row_pos, arrived_at FROM extract_rows) USING (row_pos)
