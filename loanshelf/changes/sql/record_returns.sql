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
), issued AS (
    SELECT
        (SELECT coalesce(max(overdue_fine_id), 0) FROM overdue_fines)
            + row_number() OVER (ORDER BY seq) AS overdue_fine_id,
        loan_id,
        member_id,
        overdue_fee AS overdue_fine,
        0.00 AS amount_repaid,
        overdue_fee::DECIMAL(18, 2) AS outstanding_balance
    FROM returned
    ANTI JOIN overdue_fines USING (loan_id)
    WHERE date_returned > due_date
), fines AS (
    SELECT f.* REPLACE (if(is_back, overdue_fine - amount_repaid, outstanding_balance) AS outstanding_balance)
    FROM overdue_fines f
    LEFT JOIN returned USING (loan_id)
    UNION ALL
    FROM issued
)
SELECT
    loan_id,
    date_returned,
    overdue_fee,
    (SELECT overdue_fine_id FROM issued WHERE loan_id = r.loan_id) AS new_fine_id,
    (SELECT sum(outstanding_balance) FROM fines WHERE loan_id = r.loan_id)::DECIMAL(18, 2) AS fine_balance,
    if(i.item_id IN (SELECT item_id FROM returned WHERE was_open AND is_back), 1, item_status_id) AS item_status_id
FROM returned r
LEFT JOIN catalog_items i USING (item_id)
