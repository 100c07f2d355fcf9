-- with: csv_fields, csv_columns
SELECT * FROM (
    SELECT file_name, record_no, column_name,
           CASE WHEN field_no IS NULL THEN default_value
                WHEN fields[field_no] NOT IN (
                    '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                    '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
                THEN fields[field_no] END AS cell
    FROM csv_fields JOIN csv_columns USING (file_name)
    WHERE NOT is_header AND NOT file_refused AND len(fields) <= width
) PIVOT (min(cell) FOR column_name IN (
    'row_id', 'order_id', 'order_date', 'ship_date', 'ship_mode', 'customer_id', 'customer_name',
    'segment', 'city', 'state', 'country', 'postal_code', 'region', 'market', 'product_id',
    'category', 'sub_category', 'product_name', 'sales', 'quantity', 'discount', 'profit',
    'shipping_cost', 'order_priority'))
