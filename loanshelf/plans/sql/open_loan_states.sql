SELECT loan_id, TIMESTAMP '2023-03-06 12:00:00' AS as_of, due_date < as_of AS is_overdue
FROM loans
WHERE date_returned IS NULL
