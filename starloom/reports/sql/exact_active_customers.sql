SELECT market, period, count(*) AS order_count, count(DISTINCT customer_id) AS customers
FROM (SELECT *, unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all']) AS period
      FROM oltp_orders JOIN oltp_locations USING (location_id))
GROUP BY period, ROLLUP (market)
