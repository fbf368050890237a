SELECT DISTINCT
    seq,
    member_id,
    (SELECT count(*) FROM loans WHERE member_id = r.member_id AND date_returned IS NULL)::INT AS open_loans
FROM checkout_requests r
