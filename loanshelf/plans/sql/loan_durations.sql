SELECT
    loan_id,
    CASE WHEN date_returned >= date_taken_out THEN date_returned - date_taken_out END::INT AS days_kept,
    (date_returned - due_date)::INT AS days_late
FROM loans
