-- with: point_in_time_lookup
WITH latest AS (
    SELECT customer_id, last(segment ORDER BY valid_from, customer_key) AS segment_now
    FROM customer_versions WHERE is_current = 1 GROUP BY ALL
)
SELECT year(order_date)::INTEGER AS order_year, segment AS segment_then, segment_now, count(*) AS line_count,
       count(DISTINCT customer_id) AS customers, sum(sales)::DECIMAL(22, 2) AS total_sales,
       sum(profit)::DECIMAL(22, 2) AS total_profit
FROM oltp_order_lines JOIN point_in_time_lookup USING (order_id) LEFT JOIN latest USING (customer_id)
GROUP BY ALL
