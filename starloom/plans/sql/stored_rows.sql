-- Measures as they are stored; null where one does not fit.
-- with: parsed_rows
SELECT * REPLACE (
    coalesce(postal_code, 'N/A') AS postal_code,
    try_cast(printf('%.2f', coalesce(sales, 0)) AS DECIMAL(12, 2)) AS sales,
    try_cast(trunc(coalesce(quantity, 1)) AS INTEGER) AS quantity,
    try_cast(round(try_cast(printf('%.4f', coalesce(discount, 0)) AS DECIMAL(18, 4)), 2)
             AS DECIMAL(5, 2)) AS discount,
    try_cast(printf('%.2f', coalesce(profit, 0)) AS DECIMAL(12, 2)) AS profit,
    try_cast(printf('%.2f', coalesce(shipping_cost, 0)) AS DECIMAL(10, 2)) AS shipping_cost)
FROM parsed_rows
