SELECT
    overdue_fine_id,
    loan_id,
    outstanding_balance AS old_balance,
    (overdue_fine - amount_repaid)::DECIMAL(18, 2) AS new_balance
FROM overdue_fines
JOIN loans USING (loan_id)
WHERE date_returned <> DATE '1900-01-01' AND old_balance <> new_balance
