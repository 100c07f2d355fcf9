-- with: dated_offences, clean_extract
SELECT r.column_name, (SELECT count(*) FROM clean_extract) AS rows_checked, count(row_pos) AS violations,
       min(row_pos) AS first_row_pos
FROM cell_rules r LEFT JOIN dated_offences o ON o.column_name = r.column_name AND kind = 'missing_value'
WHERE if_null = 'missing_value'
GROUP BY r.column_name
