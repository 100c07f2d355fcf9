-- with: build_locations, stored_places
SELECT *, false AS is_new FROM oltp_locations
UNION ALL
SELECT * REPLACE ((SELECT coalesce(max(location_id), 0) FROM oltp_locations)
                  + row_number() OVER (ORDER BY location_id) AS location_id), true
FROM build_locations ANTI JOIN stored_places USING (city, state, country, postal_code, region, market)
