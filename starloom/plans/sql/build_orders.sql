-- with: first_order_rows, build_locations, build_shippers
SELECT order_id, customer_id, max(location_id) AS location_id, shipper_id, order_date, ship_date,
       order_priority
FROM first_order_rows
JOIN build_locations USING (city, state, country, market)
JOIN build_shippers USING (ship_mode)
GROUP BY ALL
