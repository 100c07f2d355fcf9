-- with: parsed_rows
SELECT row_pos, row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name,
       segment, city, state, country, coalesce(postal_code, 'N/A') AS postal_code, region, market,
       product_id, category, sub_category, product_name, coalesce(sales, 0) AS sales,
       try_cast(trunc(coalesce(quantity, 1)) AS INTEGER) AS quantity,
       coalesce(discount, 0) AS discount, coalesce(profit, 0) AS profit,
       coalesce(shipping_cost, 0) AS shipping_cost, order_priority, supplier_name
FROM parsed_rows
WHERE order_date IS NOT NULL AND ship_date IS NOT NULL
