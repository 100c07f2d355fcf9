-- with: csv_columns
SELECT * EXCLUDE (width) FROM csv_columns
