-- with: csv_cells as extract_cells, offences
SELECT file_name, record_no, min(kind) AS reason, string_agg(column_name, ',' ORDER BY place) AS bad_columns
FROM offences
JOIN (SELECT file_name, record_no, row_number() OVER (ORDER BY file_name, record_no) AS row_pos
      FROM read_extract_csv) USING (row_pos)
GROUP BY ALL
UNION ALL
SELECT DISTINCT file_name, record_no, if(file_refused, 'refused_file', 'overlong_record'), NULL
FROM csv_fields JOIN csv_columns USING (file_name)
WHERE NOT is_header AND (file_refused OR len(fields) > width)
