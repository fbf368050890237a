SELECT
    CASE
        WHEN date_returned IS NULL THEN 'unknown'
        WHEN DATE '2023-03-06' - date_returned <= 30 THEN '0-30'
        WHEN DATE '2023-03-06' - date_returned <= 90 THEN '31-90'
        WHEN DATE '2023-03-06' - date_returned <= 365 THEN '91-365'
        ELSE 'over 365'
    END AS age_band,
    count(*) AS fines,
    count(DISTINCT f.member_id) AS debtors,
    sum(outstanding_balance)::DECIMAL(18, 2) AS balance
FROM overdue_fines f
LEFT JOIN loans USING (loan_id)
WHERE outstanding_balance > 0
GROUP BY ALL
