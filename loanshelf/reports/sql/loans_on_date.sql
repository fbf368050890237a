SELECT count(*) FILTER (date_taken_out = DATE '2023-02-19') AS num_loans
FROM loans
