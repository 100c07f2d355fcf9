-- with: offences
SELECT * FROM offences QUALIFY NOT bool_or(kind = 'bad_date') OVER (PARTITION BY row_pos)
