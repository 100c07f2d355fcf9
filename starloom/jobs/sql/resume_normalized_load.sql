-- with: build_order_lines, first_order_rows
SELECT order_id, customer_id, order_date, count(*) AS line_count, min(line_id) AS first_line_id,
       max(line_id) AS last_line_id, sum(l.sales)::DECIMAL(22, 2) AS total_sales
FROM first_order_rows JOIN build_order_lines l USING (order_id)
GROUP BY ALL
