-- with: keyed_rows
SELECT row_pos, product_key, customer_key, location_key,
       list_count([product_key, customer_key, location_key]) = 3 AS resolved,
       strftime(order_date, '%Y%m%d')::INTEGER AS order_date_key,
       strftime(ship_date, '%Y%m%d')::INTEGER AS ship_date_key, sales,
       greatest(ship_date - order_date, 0)::INTEGER AS delivery_days
FROM keyed_rows
