-- with: sold_lines
SELECT customer_id, (max(max(order_date)) OVER () - max(order_date))::INTEGER AS recency_days,
       count(DISTINCT order_id) AS order_count, sum(sales)::DECIMAL(22, 2) AS total_sales
FROM sold_lines GROUP BY customer_id
