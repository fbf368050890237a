SELECT * FROM loans WHERE date_returned IS NULL
