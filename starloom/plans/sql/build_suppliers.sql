-- with: loadable_rows
SELECT row_number() OVER (ORDER BY supplier_name) AS supplier_id, supplier_name
FROM loadable_rows WHERE supplier_name IS NOT NULL GROUP BY supplier_name
