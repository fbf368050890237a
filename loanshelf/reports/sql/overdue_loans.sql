SELECT
    loan_id,
    first_name || ' ' || last_name AS full_name,
    item_title,
    ['Book', 'Journal', 'DVD', 'Other Media'][item_type_id] AS item_type,
    date_taken_out,
    due_date,
    ((DATE '2023-03-06' - due_date) * 0.10)::DECIMAL(12, 2) AS overdue_fee
FROM loans
JOIN members USING (member_id)
JOIN catalog_items USING (item_id)
WHERE date_returned IS NULL AND due_date < TIMESTAMP '2023-03-06 12:00:00' AND item_type_id BETWEEN 1 AND 4
ORDER BY date_taken_out DESC, loan_id
