-- with: loadable_rows
SELECT customer_id, customer_name, segment
FROM loadable_rows QUALIFY row_pos = min(row_pos) OVER (PARTITION BY customer_id)
