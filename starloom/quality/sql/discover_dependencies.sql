-- with: loadable_rows
WITH cells AS (
    FROM (SELECT row_pos, COLUMNS(* EXCLUDE (row_pos))::VARCHAR FROM loadable_rows)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (
        order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, city, state, country,
        postal_code, region, market, product_id, category, sub_category, product_name, order_priority, supplier_name))
    SELECT row_pos, name, cell
), together AS (
    SELECT a.name AS determinant, b.name AS dependent, a.cell, count(*) AS n
    FROM cells a JOIN cells b ON a.row_pos = b.row_pos AND a.name != b.name GROUP BY a.name, b.name, a.cell, b.cell
), per_value AS (
    SELECT determinant, dependent, cell, count(*) AS partners, sum(n) AS n, max(n) AS most FROM together GROUP BY ALL
)
SELECT determinant, dependent, count(*) AS determinant_values, count(*) FILTER (partners > 1) AS conflicting_values,
       sum(n - most)::BIGINT AS violating_rows, sum(most) / sum(n) AS strength
FROM per_value GROUP BY ALL
