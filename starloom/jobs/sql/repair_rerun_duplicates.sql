-- with: lookup_rows
WITH uses(table_name, id) AS (
    SELECT 'oltp_locations', location_id FROM oltp_orders
    UNION ALL SELECT 'oltp_shippers', shipper_id FROM oltp_orders
    UNION ALL SELECT 'oltp_suppliers', supplier_id FROM oltp_products
    UNION ALL SELECT 'oltp_categories', category_id FROM oltp_products
), removed AS (
    SELECT table_name, id AS removed_id, max(id) OVER (PARTITION BY table_name, member) AS kept_id
    FROM lookup_rows QUALIFY id != kept_id
)
SELECT *, (SELECT count(*) FROM uses u WHERE u.table_name = r.table_name AND u.id = removed_id) AS repointed_rows
FROM removed r
