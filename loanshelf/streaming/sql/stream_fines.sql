-- The fine ids are those of a feed that arrives in one piece.
WITH returned AS (
    SELECT
        l.* REPLACE (
            r.date_returned AS date_returned,
            if(r.date_returned > due_date, (r.date_returned - due_date) * 0.10, overdue_fee)::DECIMAL(5, 2)
                AS overdue_fee
        ),
        seq,
        l.date_returned IS NULL AS was_open,
        r.date_returned <> DATE '1900-01-01' AS is_back
    FROM loans l
    JOIN return_requests r USING (loan_id)
    WHERE r.date_returned < due_date + 10000
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY seq DESC) = 1
)
SELECT
    loan_id,
    (SELECT coalesce(max(overdue_fine_id), 0) FROM overdue_fines) + row_number() OVER (ORDER BY seq) AS overdue_fine_id,
    member_id,
    date_returned,
    overdue_fee::DECIMAL(10, 2) AS overdue_fine,
    0::DECIMAL(10, 2) AS amount_repaid,
    overdue_fee::DECIMAL(10, 2) AS outstanding_balance
FROM returned
ANTI JOIN overdue_fines USING (loan_id)
WHERE date_returned > due_date
