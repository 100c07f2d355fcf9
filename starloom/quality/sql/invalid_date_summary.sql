-- with: parsed_rows
SELECT count(*) AS rows_read, count(*) - count(order_date) AS bad_order_dates,
       count(*) - count(ship_date) AS bad_ship_dates, bad_order_dates + bad_ship_dates AS bad_cells,
       count(*) - count(ship_date - order_date) AS rows_dropped, count(ship_date - order_date) AS rows_kept,
       min(order_date) FILTER (ship_date IS NOT NULL) AS first_order_date,
       max(order_date) FILTER (ship_date IS NOT NULL) AS last_order_date,
       max(ship_date) FILTER (order_date IS NOT NULL) AS last_ship_date,
       count(*) FILTER (ship_date < order_date) AS shipped_early
FROM parsed_rows
