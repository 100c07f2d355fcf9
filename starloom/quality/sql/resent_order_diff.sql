-- with: first_order_rows
WITH sent AS (SELECT order_id, product_id, sales, quantity, discount, profit, shipping_cost FROM loadable_rows),
kept AS (SELECT * EXCLUDE (line_id) FROM oltp_order_lines),
matched AS (FROM sent INTERSECT ALL FROM kept)
SELECT o.order_id,
       (r.customer_id, r.order_date, r.ship_date, r.order_priority)
       != (o.customer_id, o.order_date, o.ship_date, o.order_priority) AS header_changed,
       (SELECT count(*) FROM kept WHERE order_id = o.order_id) AS stored_lines,
       (SELECT count(*) FROM sent WHERE order_id = o.order_id) AS sent_lines,
       (SELECT count(*) FROM matched WHERE order_id = o.order_id) AS matched_lines,
       ((SELECT sum(sales) FROM sent WHERE order_id = o.order_id)
        - (SELECT coalesce(sum(sales), 0) FROM kept WHERE order_id = o.order_id)
       )::DECIMAL(22, 2) AS sales_difference
FROM first_order_rows r JOIN oltp_orders o ON o.order_id = r.order_id
