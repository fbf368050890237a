SELECT overdue_fine_id, loan_id, due_date, date_returned, overdue_fine FROM loans JOIN overdue_fines USING (loan_id)
