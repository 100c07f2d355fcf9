SELECT line_id, order_id, product_id, customer_id, city, state, country, market, ship_mode,
       order_priority, order_date, ship_date, sales, quantity, discount, profit, shipping_cost
FROM oltp_order_lines
JOIN oltp_orders USING (order_id)
JOIN oltp_locations USING (location_id)
JOIN oltp_shippers USING (shipper_id)
