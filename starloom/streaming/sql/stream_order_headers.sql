-- with: first_order_rows, loadable_extract
SELECT order_id, o.row_pos AS first_row_pos, o.customer_id, o.ship_mode, o.order_priority, o.order_date,
       o.ship_date, count(*) AS line_count, sum(l.sales)::DECIMAL(22, 2) AS total_sales,
       max(arrived_at) AS last_arrived_at
FROM first_order_rows o JOIN loadable_extract l USING (order_id) GROUP BY ALL
