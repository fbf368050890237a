SELECT
    loan_id,
    item_title,
    ['Book', 'Journal', 'DVD', 'Other Media'][item_type_id] AS item_type,
    date_taken_out,
    due_date,
    date_returned
FROM loans
JOIN catalog_items USING (item_id)
WHERE member_id = 3 AND item_type_id BETWEEN 1 AND 4
ORDER BY date_taken_out DESC, loan_id
