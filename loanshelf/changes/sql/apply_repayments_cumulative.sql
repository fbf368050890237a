WITH judged AS (
    SELECT DISTINCT
        *,
        CASE
            WHEN member_id IS NULL OR overdue_fine_id IS NULL OR amount_repaid IS NULL OR repayment_date IS NULL
                OR repayment_method_id IS NULL OR abs(amount_repaid) >= 100000000 THEN 'invalid'
            WHEN member_id NOT IN (SELECT member_id FROM members) THEN 'unknown_member'
            WHEN overdue_fine_id NOT IN (SELECT overdue_fine_id FROM overdue_fines) THEN 'unknown_fine'
            WHEN repayment_method_id NOT IN (1, 2) THEN 'unknown_method'
            ELSE 'recorded'
        END AS outcome
    FROM payment_requests
), recorded AS (
    SELECT
        * REPLACE (amount_repaid::DECIMAL(10, 2) AS amount_repaid),
        (SELECT coalesce(max(repayment_id), 0) FROM repayments) + row_number() OVER (ORDER BY seq) AS repayment_id
    FROM judged
    WHERE outcome = 'recorded'
), paid AS (
    SELECT overdue_fine_id, count(*) AS n, sum(amount_repaid) AS total FROM recorded GROUP BY ALL
)
SELECT
    overdue_fine_id,
    coalesce(n, 0) AS payments,
    (amount_repaid + coalesce(total, 0))::DECIMAL(18, 2) AS amount_repaid,
    coalesce(overdue_fine - amount_repaid - total, outstanding_balance)::DECIMAL(18, 2) AS outstanding_balance
FROM overdue_fines
LEFT JOIN paid USING (overdue_fine_id)
