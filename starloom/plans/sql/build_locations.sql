-- with: loadable_rows
SELECT row_number() OVER (ORDER BY country, city, min(row_pos)) AS location_id,
       city, state, country, postal_code, region, market
FROM loadable_rows
GROUP BY city, state, country, postal_code, region, market
