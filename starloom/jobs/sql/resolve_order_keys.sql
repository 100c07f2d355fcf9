-- with: first_order_rows
SELECT order_id, max(l.location_id) AS location_id, max(s.shipper_id) AS shipper_id,
       count(l.location_id) > 0 AND count(s.shipper_id) > 0 AS accepted
FROM first_order_rows
LEFT JOIN oltp_locations l USING (city, state, country, market)
LEFT JOIN oltp_shippers s USING (ship_mode)
GROUP BY ALL
