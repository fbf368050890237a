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
), credited AS (
    SELECT seq, repayment_id, overdue_fine, arg_max(r.amount_repaid, seq) OVER (PARTITION BY overdue_fine_id) AS repaid
    FROM recorded r
    JOIN overdue_fines USING (overdue_fine_id)
)
SELECT
    seq,
    outcome,
    repayment_id,
    overdue_fine_id,
    repaid AS fine_repaid,
    (overdue_fine - repaid)::DECIMAL(18, 2) AS fine_balance
FROM judged
LEFT JOIN credited USING (seq)
