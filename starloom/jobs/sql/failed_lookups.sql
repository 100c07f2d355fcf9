-- with: keyed_rows
SELECT row_pos,
       [miss FOR miss IN [
           CASE WHEN product_key IS NULL THEN format('ProductID={}', product_id) END,
           CASE WHEN customer_key IS NULL THEN format('CustomerID={}', customer_id) END,
           CASE WHEN location_key IS NULL THEN format('Loc=({},{},{})', city, country, market) END,
           CASE WHEN ship_mode_key IS NULL THEN format('Ship=({},{})', ship_mode, order_priority) END
       ] IF miss IS NOT NULL] AS misses
FROM keyed_rows
