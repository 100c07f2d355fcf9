-- The rows of the four stored lookup tables, with their attributes as one list.
-- with: stored_places
SELECT 'oltp_locations' AS table_name, location_id AS id,
       [city, state, country, postal_code, region, market] AS member
FROM stored_places
UNION ALL SELECT 'oltp_shippers', shipper_id, [ship_mode] FROM oltp_shippers
UNION ALL SELECT 'oltp_suppliers', supplier_id, [supplier_name] FROM oltp_suppliers
UNION ALL SELECT 'oltp_categories', category_id, [category_name, sub_category] FROM oltp_categories
