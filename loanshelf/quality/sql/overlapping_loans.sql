WITH stays AS (
    SELECT
        *,
        max({'back_on': coalesce(date_returned, 'infinity'), 'minus_id': -loan_id, 'member_id': member_id}) OVER (
            PARTITION BY item_id ORDER BY date_taken_out, loan_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS blocker
    FROM loans
)
SELECT loan_id, item_id, -blocker.minus_id AS blocking_loan_id, blocker.member_id = member_id AS same_member
FROM stays
WHERE blocker.back_on > date_taken_out
