-- Per checked column, in table order: what a null means, and the text limit.
SELECT * FROM (VALUES
    (1, 'order_id', 'missing_value', 25), (2, 'order_date', 'bad_date', NULL),
    (3, 'ship_date', 'bad_date', NULL), (4, 'ship_mode', 'missing_value', 30),
    (5, 'customer_id', 'missing_value', 20), (6, 'customer_name', 'missing_value', 100),
    (7, 'segment', 'missing_value', 20), (8, 'city', 'missing_value', 100),
    (9, 'state', 'missing_value', 100), (10, 'country', 'missing_value', 100),
    (11, 'postal_code', NULL, 20), (12, 'region', 'missing_value', 50),
    (13, 'market', 'missing_value', 20), (14, 'product_id', 'missing_value', 20),
    (15, 'category', 'missing_value', 50), (16, 'sub_category', 'missing_value', 50),
    (17, 'product_name', 'missing_value', 200), (18, 'sales', 'over_limit', NULL),
    (19, 'quantity', 'over_limit', NULL), (20, 'discount', 'over_limit', NULL),
    (21, 'profit', 'over_limit', NULL), (22, 'shipping_cost', 'over_limit', NULL),
    (23, 'order_priority', 'missing_value', 15), (24, 'supplier_name', NULL, 150)
) AS rules(place, column_name, if_null, max_length)
