WITH fined AS (
    SELECT loan_id
    FROM overdue_fines
    JOIN members USING (member_id)
    JOIN loans USING (loan_id)
    JOIN catalog_items USING (item_id)
    WHERE item_type_id BETWEEN 1 AND 4 AND item_status_id BETWEEN 1 AND 4
)
SELECT date_taken_out AS loan_date, count(*) AS total_loans, count(*) FILTER (loan_id IN (FROM fined)) AS fined_loans
FROM loans
GROUP BY date_taken_out
