SELECT
    repayment_id,
    r.amount_repaid <= 0 AS not_positive,
    repayment_id > min(repayment_id) OVER copies AS entered_twice,
    coalesce(r.member_id <> f.member_id, false) AS other_payer,
    coalesce(repayment_date < date_returned, false) AS before_return,
    coalesce(sum(r.amount_repaid) OVER so_far > overdue_fine, false) AS overpaid
FROM repayments r
LEFT JOIN overdue_fines f USING (overdue_fine_id)
LEFT JOIN loans USING (loan_id)
WINDOW
    copies AS (PARTITION BY r.member_id, overdue_fine_id, r.amount_repaid, repayment_date, repayment_method_id),
    so_far AS (PARTITION BY overdue_fine_id ORDER BY repayment_id)
QUALIFY not_positive OR entered_twice OR other_payer OR before_return OR overpaid
