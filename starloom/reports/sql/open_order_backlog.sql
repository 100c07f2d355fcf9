-- with: sold_orders, dim_date
WITH days AS (
    SELECT ship_mode, unnest((SELECT list(full_date) FROM dim_date)) AS full_date
    FROM (SELECT DISTINCT ship_mode FROM sold_orders)
), waiting AS (
    SELECT *, order_date + unnest(range(days))::INTEGER AS full_date FROM sold_orders
)
SELECT ship_mode, full_date, count(order_id) AS open_orders,
       coalesce(sum(sales), 0)::DECIMAL(22, 2) AS open_sales, min(order_date) AS oldest_order_date
FROM days LEFT JOIN waiting USING (ship_mode, full_date) GROUP BY ALL
