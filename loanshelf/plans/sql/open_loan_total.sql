SELECT count(*) AS open_loans FROM loans WHERE date_returned IS NULL
