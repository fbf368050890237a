WITH titled AS (
    SELECT
        *,
        item_type_id BETWEEN 1 AND 4 AS has_type,
        date_returned IS NULL AND member_id IN (SELECT member_id FROM members) AS is_open_for_member
    FROM loans
    JOIN catalog_items USING (item_id)
)
SELECT 'search' AS report, item_id AS row_id, item_title FROM catalog_items WHERE lower(item_title) LIKE '%l_ntern%'
UNION ALL
SELECT 'due_soon', loan_id, item_title FROM titled WHERE is_open_for_member AND due_date <= DATE '2023-03-15'
UNION ALL
SELECT 'history', loan_id, item_title FROM titled WHERE member_id = 3 AND has_type
UNION ALL
SELECT 'overdue', loan_id, item_title FROM titled WHERE is_open_for_member AND has_type AND due_date < DATE '2023-03-01'
