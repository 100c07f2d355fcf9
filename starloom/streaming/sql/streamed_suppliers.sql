-- The suppliers after the stream. The ids of new ones depend on how it was cut.
-- with: build_suppliers
SELECT supplier_name, false AS is_new, count(*) AS stored_rows FROM oltp_suppliers GROUP BY ALL
UNION ALL
SELECT supplier_name, true, 1 FROM build_suppliers ANTI JOIN oltp_suppliers USING (supplier_name)
