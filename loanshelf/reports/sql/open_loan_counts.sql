SELECT m.member_id, count(loan_id) AS open_loans
FROM members m
LEFT JOIN loans l ON l.member_id = m.member_id AND date_returned IS NULL
GROUP BY ALL
