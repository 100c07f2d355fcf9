-- with: order_line_join, dim_product, uncovered_orders
WITH failed AS (
    SELECT line_id, row_number() OVER (ORDER BY order_date, line_id) AS place,
           concat_ws(', ',
               CASE WHEN product_id NOT IN (SELECT product_id FROM dim_product) THEN 'ProductID=' || product_id END,
               CASE WHEN order_id IN (FROM uncovered_orders) THEN 'CustomerID=' || customer_id END) AS reason
    FROM order_line_join
)
SELECT (row_number() OVER (ORDER BY min(place)))::INTEGER AS met_no, reason, count(*) AS skipped_lines,
       arg_min(line_id, place) AS first_line_id, (sum(count(*)) OVER ())::BIGINT AS total_skipped
FROM failed WHERE reason != '' GROUP BY reason QUALIFY met_no <= 10
