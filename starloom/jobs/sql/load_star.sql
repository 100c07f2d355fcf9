-- with: sold_lines
SELECT row_number() OVER (ORDER BY order_date, line_id) AS sales_key, order_id, product_id, category,
       coalesce(supplier_name, 'Unknown') AS supplier_name, customer_id, segment, city, state, country,
       market, ship_mode, order_priority, order_date, ship_date, sales, quantity,
       discount::DECIMAL(6, 4) AS discount, profit, shipping_cost,
       greatest(ship_date - order_date, 0)::INTEGER AS delivery_days
FROM sold_lines LEFT JOIN oltp_suppliers USING (supplier_id)
