-- Per file and canonical column: where the header has it, and what stands in for it.
-- with: csv_fields
WITH headers AS (
    SELECT file_name, list_transform(fields, lambda f: translate(lower(trim(f)), ' -', '__')) AS names
    FROM csv_fields WHERE is_header
), wanted AS (
    SELECT *, unnest([
        'row_id', 'order_id', 'order_date', 'ship_date', 'ship_mode', 'customer_id', 'customer_name',
        'segment', 'city', 'state', 'country', 'postal_code', 'region', 'market', 'product_id',
        'category', 'sub_category', 'product_name', 'sales', 'quantity', 'discount', 'profit',
        'shipping_cost', 'order_priority']) AS column_name
    FROM headers
), matched AS (
    SELECT *,
           coalesce(list_position(names, column_name),
                    CASE column_name
                        WHEN 'sub_category' THEN list_position(names, 'subcategory')
                        WHEN 'shipping_cost'
                            THEN coalesce(list_position(names, 'freight'), list_position(names, 'shipping'))
                    END) AS field_no,
           CASE WHEN list_contains(names, column_name) THEN 'present'
                WHEN field_no IS NOT NULL THEN 'renamed'
                WHEN column_name IN ('order_id', 'order_date', 'ship_date', 'customer_id', 'product_id',
                                     'product_name') THEN 'absent'
                ELSE 'defaulted' END AS status
    FROM wanted
)
SELECT file_name, column_name, status, field_no,
       CASE WHEN status = 'defaulted'
            THEN if(column_name IN ('postal_code', 'region', 'market'), 'N/A', '0') END AS default_value,
       bool_or(status = 'absent' OR list_unique(names) < len(names)) OVER (PARTITION BY file_name) AS file_refused,
       len(names) AS width
FROM matched
