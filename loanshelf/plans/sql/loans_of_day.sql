SELECT * FROM loans WHERE date_taken_out = DATE '2023-02-19'
