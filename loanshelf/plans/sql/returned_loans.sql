SELECT * FROM loans WHERE date_returned <> DATE '1900-01-01'
