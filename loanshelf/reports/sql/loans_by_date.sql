SELECT date_taken_out AS loan_date, count(*) AS total_loans
FROM loans
GROUP BY ALL
