SELECT
    (SELECT coalesce(max(overdue_fine_id), 0) FROM overdue_fines)
        + row_number() OVER (ORDER BY loan_id) AS overdue_fine_id,
    loan_id,
    member_id,
    ((date_returned - due_date) * 0.10)::DECIMAL(10, 2) AS overdue_fine,
    0::DECIMAL(10, 2) AS amount_repaid,
    overdue_fine AS outstanding_balance
FROM loans
ANTI JOIN overdue_fines USING (loan_id)
WHERE date_returned - due_date BETWEEN 1 AND 9999
