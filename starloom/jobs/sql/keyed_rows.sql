-- The loadable rows with the key that each stored dimension gives them.
-- with: loadable_rows, dim_product, dim_location, dim_ship_mode
SELECT r.*,
       (SELECT product_key FROM dim_product d WHERE d.product_id = r.product_id) AS product_key,
       (SELECT first(customer_key ORDER BY valid_from, customer_key) FROM customer_versions v
        WHERE v.customer_id = r.customer_id
          AND r.order_date BETWEEN valid_from AND coalesce(valid_to, 'infinity')) AS customer_key,
       (SELECT max(location_key) FROM dim_location d
        WHERE d.city = r.city AND d.state = r.state AND d.country = r.country
          AND d.market = r.market) AS location_key,
       (SELECT ship_mode_key FROM dim_ship_mode d
        WHERE d.ship_mode = r.ship_mode AND d.order_priority = r.order_priority) AS ship_mode_key
FROM loadable_rows r
