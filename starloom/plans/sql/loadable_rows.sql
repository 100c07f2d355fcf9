-- with: stored_rows, offences
SELECT * FROM stored_rows ANTI JOIN offences USING (row_pos)
