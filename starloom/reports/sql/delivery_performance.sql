-- with: sold_orders
SELECT ship_mode, order_priority, count(*) AS order_count,
       count(*) FILTER (ship_date < order_date) AS shipped_early, avg(days) AS mean_days,
       list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
       list(days ORDER BY days)[(count(*) * 9 + 9) // 10] AS p90_days, max(days) AS max_days,
       sum(shipping_cost)::DECIMAL(22, 2) AS total_shipping_cost
FROM sold_orders GROUP BY ALL
