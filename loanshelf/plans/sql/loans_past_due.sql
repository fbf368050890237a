SELECT * FROM loans WHERE date_returned IS NULL AND due_date < TIMESTAMP '2023-03-06 12:00:00'
