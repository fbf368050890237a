SELECT
    member_id,
    first_name || ' ' || last_name AS full_name,
    email,
    count(*) FILTER (due_date <= DATE '2023-03-06') AS overdue_loans,
    count(*) FILTER (due_date > DATE '2023-03-06') AS due_soon_loans,
    (sum(greatest(DATE '2023-03-06' - due_date, 0))::BIGINT * 0.10)::DECIMAL(18, 2) AS accrued_fee,
    list(loan_id ORDER BY due_date, loan_id) AS loan_ids,
    first(item_title ORDER BY due_date, loan_id) AS first_title
FROM loans
JOIN members USING (member_id)
JOIN catalog_items USING (item_id)
WHERE date_returned IS NULL AND due_date <= DATE '2023-03-11'
GROUP BY ALL
