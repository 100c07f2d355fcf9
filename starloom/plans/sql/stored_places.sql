SELECT * REPLACE (coalesce(postal_code, 'N/A') AS postal_code) FROM oltp_locations
