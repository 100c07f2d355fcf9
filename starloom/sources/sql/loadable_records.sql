-- The loadable rows of the CSV files, each with its file and record number.
-- with: csv_cells as extract_cells, loadable_rows
SELECT *
FROM (SELECT file_name, record_no, row_number() OVER (ORDER BY file_name, record_no) AS row_pos FROM read_extract_csv)
JOIN loadable_rows USING (row_pos)
