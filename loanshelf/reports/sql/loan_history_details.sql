SELECT
    first_name || ' ' || last_name AS full_name,
    loan_id,
    date_taken_out,
    due_date,
    date_returned,
    overdue_fine,
    item_title,
    ['Book', 'Journal', 'DVD', 'Other Media'][item_type_id] AS item_type,
    author,
    year_of_publication,
    date_added,
    isbn,
    ['Available', 'On Loan', 'Overdue', 'Lost/Removed'][item_status_id] AS item_status
FROM overdue_fines
JOIN members USING (member_id)
JOIN loans USING (loan_id)
JOIN catalog_items USING (item_id)
WHERE item_type_id BETWEEN 1 AND 4 AND item_status_id BETWEEN 1 AND 4
