WITH still_out AS (
    SELECT item_id, count(*) AS n, min(due_date) AS earliest_due FROM loans WHERE date_returned IS NULL GROUP BY ALL
)
SELECT
    item_id,
    item_status_id AS stored_status,
    CASE
        WHEN item_status_id = 4 OR date_removed IS NOT NULL THEN 4
        WHEN earliest_due <= DATE '2023-03-06' THEN 3
        WHEN n > 0 THEN 2
        ELSE 1
    END AS expected_status,
    coalesce(n, 0) AS open_loans,
    earliest_due
FROM catalog_items
LEFT JOIN still_out USING (item_id)
WHERE stored_status <> expected_status
