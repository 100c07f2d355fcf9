-- with: sold_lines
SELECT order_id, ship_mode, order_priority, order_date, ship_date,
       greatest(ship_date - order_date, 0)::INTEGER AS days, sum(sales) AS sales,
       sum(shipping_cost) AS shipping_cost
FROM sold_lines GROUP BY ALL
