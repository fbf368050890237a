SELECT
    loan_id,
    member_id,
    item_id,
    date_returned,
    coalesce(fines, 0) AS fines,
    coalesce(payments, 0) AS payments,
    coalesce(fined, 0)::DECIMAL(18, 2) AS fine_total,
    coalesce(paid, 0)::DECIMAL(18, 2) AS paid_total
FROM loans
LEFT JOIN (
    SELECT loan_id, count(*) AS fines, sum(overdue_fine) AS fined, bool_and(outstanding_balance = 0) AS is_paid
    FROM overdue_fines GROUP BY loan_id
) USING (loan_id)
LEFT JOIN (
    SELECT loan_id, count(*) AS payments, sum(r.amount_repaid) AS paid
    FROM repayments r JOIN overdue_fines USING (overdue_fine_id) GROUP BY loan_id
) USING (loan_id)
WHERE date_returned < DATE '2022-03-01' AND date_returned <> DATE '1900-01-01' AND coalesce(is_paid, true)
