-- with: lookup_rows, extract_cells
SELECT table_name, min(id) AS lowest_id, max(id) AS highest_id, count(*) AS copies
FROM (FROM lookup_rows
      UNION ALL SELECT 'oltp_order_lines', line_id,
                       [order_id, product_id, [sales, quantity, discount, profit, shipping_cost]::VARCHAR]
                FROM oltp_order_lines
      UNION ALL SELECT 'customer_versions', customer_key, [customer_id, valid_from::VARCHAR]
                FROM customer_versions
      UNION ALL SELECT 'extract_rows', row_pos, [row_id] FROM extract_cells WHERE row_id IS NOT NULL)
GROUP BY table_name, member HAVING copies > 1
