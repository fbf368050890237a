WITH winners AS (
    SELECT DISTINCT *
    FROM checkout_requests
    WHERE member_id IN (SELECT member_id FROM members)
        AND item_id IN (SELECT item_id FROM catalog_items WHERE item_status_id = 1)
        AND date_taken_out IS NOT NULL AND due_date IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY item_id)
), returned AS (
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
), counted AS (
    SELECT
        member_id,
        (SELECT count(*) FROM winners WHERE member_id = m.member_id AND date_returned IS NULL) AS opened,
        (SELECT count(*) FROM returned WHERE member_id = m.member_id AND was_open) AS closed,
        (SELECT count(*) FROM loans WHERE member_id = m.member_id AND date_returned IS NULL) AS open_before
    FROM members m
)
SELECT member_id, opened, closed, open_before + opened - closed AS open_loans
FROM counted
