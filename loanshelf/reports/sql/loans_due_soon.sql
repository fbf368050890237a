SELECT loan_id, first_name || ' ' || last_name AS member_name, item_title, due_date
FROM loans
JOIN members USING (member_id)
JOIN catalog_items USING (item_id)
WHERE date_returned IS NULL AND due_date <= DATE '2023-03-05'
