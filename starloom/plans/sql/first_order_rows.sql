-- with: loadable_rows
SELECT * FROM loadable_rows QUALIFY row_pos = min(row_pos) OVER (PARTITION BY order_id)
