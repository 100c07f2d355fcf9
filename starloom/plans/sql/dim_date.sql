SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d::DATE AS full_date, year(d)::INTEGER AS year,
       quarter(d)::INTEGER AS quarter, 'Q' || quarter(d) AS quarter_name, month(d)::INTEGER AS month,
       monthname(d) AS month_name, strftime(d, '%b') AS month_short, weekofyear(d)::INTEGER AS week,
       day(d)::INTEGER AS day_of_month, isodow(d)::INTEGER AS day_of_week, dayname(d) AS day_name,
       (isodow(d) > 5)::INTEGER AS is_weekend
FROM (SELECT unnest(generate_series(min(least(order_date, ship_date))::TIMESTAMP,
                                    max(greatest(order_date, ship_date))::TIMESTAMP,
                                    INTERVAL 1 DAY)) AS d
      FROM oltp_orders)
