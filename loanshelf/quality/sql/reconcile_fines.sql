WITH fines AS (
    SELECT
        *,
        min(overdue_fine_id) OVER (PARTITION BY loan_id) AS first_id,
        (SELECT coalesce(sum(amount_repaid), 0) FROM repayments WHERE overdue_fine_id = f.overdue_fine_id) AS paid
    FROM overdue_fines f
)
SELECT
    overdue_fine_id,
    concat_ws(
        ',',
        if(l.loan_id IS NOT NULL AND overdue_fine <> 0.10 * greatest(date_returned - due_date, 0), 'amount', NULL),
        if(outstanding_balance <> overdue_fine - amount_repaid, 'balance', NULL),
        if(first_id < overdue_fine_id, 'double', NULL),
        if(l.member_id <> f.member_id, 'member', NULL),
        if(l.loan_id IS NULL, 'no_loan', NULL),
        if(amount_repaid <> paid, 'repaid', NULL)
    ) AS findings,
    paid::DECIMAL(18, 2) AS paid_total,
    (overdue_fine - paid)::DECIMAL(18, 2) AS true_balance
FROM fines f
LEFT JOIN loans l USING (loan_id)
WHERE findings <> ''
