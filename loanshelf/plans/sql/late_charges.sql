SELECT loan_id, ((date_returned - due_date) * 0.10)::DECIMAL(12, 2) AS charge FROM loans WHERE date_returned > due_date
