-- with: dim_location
WITH chosen AS (
    SELECT city, state, country, market, count(*) AS variants,
           arg_max(postal_code, location_key) AS chosen_postal_code,
           arg_max(region, location_key) AS chosen_region
    FROM dim_location GROUP BY ALL HAVING variants > 1
)
SELECT chosen.*, count(order_id) AS order_count,
       count(order_id) FILTER (postal_code != chosen_postal_code OR region != chosen_region) AS moved_orders
FROM chosen JOIN stored_places USING (city, state, country, market) LEFT JOIN oltp_orders USING (location_id)
GROUP BY ALL
