SELECT market, year(order_date)::INTEGER AS order_year, list(value ORDER BY value) AS order_values
FROM (SELECT order_id, sum(sales) AS value FROM oltp_order_lines GROUP BY ALL)
JOIN oltp_orders USING (order_id) JOIN oltp_locations USING (location_id)
GROUP BY ALL
