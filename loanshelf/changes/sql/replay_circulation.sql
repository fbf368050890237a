WITH releases AS (
    SELECT item_id, min(seq) AS freed_by_seq
    FROM return_requests r
    JOIN loans l USING (loan_id)
    WHERE l.date_returned IS NULL AND r.date_returned < due_date + 10000
    GROUP BY loan_id, item_id
    HAVING arg_min(r.date_returned, seq) <> DATE '1900-01-01'
), screened AS (
    SELECT
        seq,
        r.item_id,
        freed_by_seq,
        CASE
            WHEN member_id IS NULL OR r.item_id IS NULL OR date_taken_out IS NULL OR due_date IS NULL THEN 'invalid'
            WHEN member_id NOT IN (SELECT member_id FROM members) THEN 'unknown_member'
            WHEN i.item_id IS NULL OR (freed_by_seq IS NULL AND item_status_id <> 1) THEN 'not_available'
        END AS refusal
    FROM (SELECT DISTINCT * FROM checkout_requests) r
    ASOF LEFT JOIN releases ON releases.item_id = r.item_id AND seq >= freed_by_seq
    LEFT JOIN catalog_items i ON i.item_id = r.item_id
), lent AS (
    SELECT
        min(seq) AS seq,
        (SELECT coalesce(max(loan_id), 0) FROM loans) + row_number() OVER (ORDER BY min(seq)) AS loan_id,
        freed_by_seq
    FROM screened
    WHERE refusal IS NULL
    GROUP BY item_id, freed_by_seq
)
SELECT
    seq, item_id, coalesce(refusal, if(loan_id IS NULL, 'not_available', 'lent')) AS outcome, loan_id, lent.freed_by_seq
FROM screened
LEFT JOIN lent USING (seq)
