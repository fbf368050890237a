SELECT * FROM loans WHERE date_returned > due_date
