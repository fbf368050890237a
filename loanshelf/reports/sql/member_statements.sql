WITH entries (entry_kind, entry_id, member_id, entry_date, amount) AS (
    SELECT 'fine', overdue_fine_id, f.member_id, date_returned, overdue_fine
    FROM overdue_fines f
    LEFT JOIN loans USING (loan_id)
    UNION ALL
    SELECT 'payment', repayment_id, f.member_id, repayment_date, -r.amount_repaid
    FROM repayments r
    JOIN overdue_fines f USING (overdue_fine_id)
)
SELECT
    entry_kind,
    entry_id,
    member_id,
    row_number() OVER so_far AS line_no,
    entry_date,
    amount,
    (sum(amount) OVER so_far)::DECIMAL(18, 2) AS running_balance
FROM entries
WINDOW so_far AS (PARTITION BY member_id ORDER BY entry_date NULLS FIRST, entry_kind, entry_id)
