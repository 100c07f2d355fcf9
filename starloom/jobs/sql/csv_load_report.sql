-- with: loadable_records
WITH placed AS (
    SELECT *, list_position([
        'row_id', 'order_id', 'order_date', 'ship_date', 'ship_mode', 'customer_id', 'customer_name',
        'segment', 'city', 'state', 'country', 'postal_code', 'region', 'market', 'product_id',
        'category', 'sub_category', 'product_name', 'sales', 'quantity', 'discount', 'profit',
        'shipping_cost', 'order_priority'], column_name) AS place
    FROM csv_columns
), files AS (
    SELECT file_name, file_refused AS refused,
           coalesce(string_agg(column_name ORDER BY place) FILTER (status = 'renamed'), '') AS renamed_columns,
           coalesce(string_agg(column_name ORDER BY place) FILTER (status = 'defaulted'), '') AS defaulted_columns
    FROM placed GROUP BY ALL
), records AS (
    SELECT file_name, record_no FROM csv_fields JOIN files USING (file_name) WHERE NOT (is_header OR refused)
), undated AS (
    SELECT file_name, record_no, true AS bad_date
    FROM (SELECT file_name, record_no, row_number() OVER (ORDER BY file_name, record_no) AS row_pos FROM read_extract_csv)
    JOIN parsed_rows USING (row_pos) WHERE order_date IS NULL OR ship_date IS NULL
)
SELECT files.*, count(record_no) AS record_count, count(order_date) AS loaded_records,
       count(bad_date) AS bad_date_records, count(record_no) - count(order_date) - count(bad_date) AS other_rejects,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM files
LEFT JOIN records USING (file_name)
LEFT JOIN undated USING (file_name, record_no)
LEFT JOIN loadable_records USING (file_name, record_no)
GROUP BY ALL
