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
SELECT * FROM loans
UNION ALL BY NAME
SELECT * EXCLUDE (seq, requested_at) FROM lent
