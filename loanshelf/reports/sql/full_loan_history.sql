WITH fines AS (
    SELECT loan_id, count(*) AS fine_count, sum(overdue_fine) AS fine_total FROM overdue_fines GROUP BY loan_id
)
SELECT
    loan_id,
    member_id,
    row_number() OVER (PARTITION BY member_id ORDER BY date_taken_out DESC, loan_id DESC) AS history_no,
    first_name || ' ' || last_name AS full_name,
    item_title,
    ['Book', 'Journal', 'DVD', 'Other Media'][item_type_id] AS item_type,
    date_taken_out,
    due_date,
    date_returned,
    coalesce(fine_count, 0) AS fines,
    fine_total::DECIMAL(18, 2) AS fine_total
FROM loans
JOIN members USING (member_id)
JOIN catalog_items USING (item_id)
LEFT JOIN fines USING (loan_id)
WHERE item_type_id BETWEEN 1 AND 4
