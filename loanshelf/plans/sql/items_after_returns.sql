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
SELECT * REPLACE (
    if(item_id IN (SELECT item_id FROM returned WHERE was_open AND is_back), 1, item_status_id) AS item_status_id
)
FROM catalog_items
