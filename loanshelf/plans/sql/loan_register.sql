SELECT loan_id, concat(first_name, ' ', last_name) AS full_name, item_title
FROM loans
JOIN members USING (member_id)
JOIN catalog_items USING (item_id)
