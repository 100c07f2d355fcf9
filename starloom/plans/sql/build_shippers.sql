-- with: loadable_rows
SELECT row_number() OVER (ORDER BY ship_mode) AS shipper_id, ship_mode
FROM loadable_rows GROUP BY ship_mode
