-- with: stored_places
SELECT row_number() OVER (ORDER BY market, country, state, city, min(location_id)) AS location_key,
       city, state, country, market, region, postal_code
FROM stored_places
GROUP BY city, state, country, market, region, postal_code
