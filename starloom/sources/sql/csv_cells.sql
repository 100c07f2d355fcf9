-- The readable records as one feed, in the order of file name and record.
-- with: read_extract_csv
SELECT row_number() OVER (ORDER BY file_name, record_no) AS row_pos, * EXCLUDE (file_name, record_no)
FROM read_extract_csv
