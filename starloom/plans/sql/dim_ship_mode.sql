SELECT row_number() OVER (ORDER BY ship_mode, order_priority) AS ship_mode_key, ship_mode, order_priority
FROM oltp_orders JOIN oltp_shippers USING (shipper_id)
GROUP BY ship_mode, order_priority
