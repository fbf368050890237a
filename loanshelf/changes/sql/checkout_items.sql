WITH winners AS (
    SELECT DISTINCT *
    FROM checkout_requests
    WHERE member_id IN (SELECT member_id FROM members)
        AND item_id IN (SELECT item_id FROM catalog_items WHERE item_status_id = 1)
        AND date_taken_out IS NOT NULL AND due_date IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY item_id)
), lent AS (
    SELECT
        *,
        (SELECT coalesce(max(loan_id), 0) FROM loans) + row_number() OVER (ORDER BY seq) AS loan_id,
        0::DECIMAL(5, 2) AS overdue_fee
    FROM winners
)
SELECT
    seq,
    CASE
        WHEN r.member_id IS NULL OR r.item_id IS NULL OR r.date_taken_out IS NULL OR r.due_date IS NULL THEN 'invalid'
        WHEN r.member_id NOT IN (SELECT member_id FROM members) THEN 'unknown_member'
        WHEN loan_id IS NULL THEN 'not_available'
        ELSE 'lent'
    END AS outcome,
    loan_id,
    r.member_id,
    r.item_id,
    overdue_fee,
    if(r.item_id IN (SELECT item_id FROM lent), 2, item_status_id) AS item_status_id
FROM (SELECT DISTINCT * FROM checkout_requests) r
LEFT JOIN lent USING (seq)
LEFT JOIN catalog_items i ON i.item_id = r.item_id
