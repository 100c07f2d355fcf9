-- Dates and numbers, null where a cell holds none, and the supplier.
-- with: extract_cells
SELECT * EXCLUDE (order_date, ship_date, sales, quantity, discount, profit, shipping_cost),
       CASE WHEN regexp_full_match(
                COLUMNS('_date$'),
                '(\d\d?/\d\d?/\d{4}|\d\d?-\d\d?-\d{4}|\d{4}-\d\d-\d\d)( ([01]?\d|2[0-3])(:[0-5]\d){1,2})?')
                AND NOT contains(COLUMNS('_date$'), '0000')
            THEN try_strptime(split_part(COLUMNS('_date$'), ' ', 1),
                              ['%m/%d/%Y', '%m-%d-%Y', '%Y-%m-%d'])::DATE END,
       CASE WHEN regexp_full_match(COLUMNS('^(sales|quantity|discount|profit|shipping_cost)$'),
                                   ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN nullif(nullif(
                     try_cast(COLUMNS('^(sales|quantity|discount|profit|shipping_cost)$') AS DOUBLE),
                     'inf'::DOUBLE), '-inf'::DOUBLE) END,
       nullif(regexp_extract(product_name, '[^\pZ\x09-\x0d\x1c-\x1f\x85]+'), '') AS supplier_name
FROM extract_cells
