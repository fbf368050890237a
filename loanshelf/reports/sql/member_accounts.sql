WITH borrowed AS (
    SELECT
        member_id,
        count(*) AS total_loans,
        count(*) FILTER (date_returned IS NULL) AS open_loans,
        count(*) FILTER (date_returned IS NULL AND due_date <= DATE '2023-03-06') AS overdue_loans,
        sum(greatest(DATE '2023-03-06' - due_date, 0)) FILTER (date_returned IS NULL)::BIGINT AS overdue_days,
        max(date_taken_out) AS last_loan_date
    FROM loans
    GROUP BY ALL
), fined AS (
    SELECT member_id, sum(overdue_fine) AS charged, sum(outstanding_balance) AS booked FROM overdue_fines GROUP BY ALL
), paid AS (
    SELECT member_id, sum(amount_repaid) AS total FROM repayments GROUP BY ALL
)
SELECT
    member_id,
    coalesce(total_loans, 0) AS total_loans,
    coalesce(open_loans, 0) AS open_loans,
    coalesce(overdue_loans, 0) AS overdue_loans,
    coalesce(overdue_days * 0.10, 0)::DECIMAL(18, 2) AS accrued_fees,
    last_loan_date,
    coalesce(charged, 0)::DECIMAL(18, 2) AS fines_charged,
    coalesce(booked, 0)::DECIMAL(18, 2) AS booked_balance,
    coalesce(total, 0)::DECIMAL(18, 2) AS paid_total,
    coalesce(borrowed.member_id, fined.member_id, paid.member_id) IS NULL AS unreferenced
FROM members
LEFT JOIN borrowed USING (member_id)
LEFT JOIN fined USING (member_id)
LEFT JOIN paid USING (member_id)
