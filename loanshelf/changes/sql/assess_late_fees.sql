SELECT
    loan_id,
    (date_returned - due_date)::INT AS days_late,
    overdue_fee AS old_fee,
    try_cast(days_late * 0.10 AS DECIMAL(5, 2)) AS new_fee
FROM loans
WHERE days_late > 0 AND (new_fee IS NULL OR new_fee IS DISTINCT FROM overdue_fee)
