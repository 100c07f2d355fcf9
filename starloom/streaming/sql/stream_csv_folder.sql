-- with: csv_cells as extract_cells, loadable_rows
WITH readable AS (
    SELECT file_name, record_no, row_number() OVER (ORDER BY file_name, record_no) AS row_pos
    FROM read_extract_csv
), files AS (
    SELECT DISTINCT file_name, file_refused AS refused FROM csv_columns
), records AS (
    SELECT file_name, record_no FROM csv_fields JOIN files USING (file_name) WHERE NOT (is_header OR refused)
)
SELECT file_name, refused, count(record_no) AS record_count,
       count(record_no) - count(row_pos) AS overlong_records,
       count(row_pos) - count(sales) AS rejected_records, count(sales) AS loaded_records,
       coalesce(sum(sales), 0)::DECIMAL(22, 2) AS total_sales
FROM files
LEFT JOIN records USING (file_name)
LEFT JOIN readable USING (file_name, record_no)
LEFT JOIN loadable_rows USING (row_pos)
GROUP BY ALL
