SELECT * EXCLUDE (seq, requested_at), 0::DECIMAL(5, 2) AS overdue_fee FROM (SELECT DISTINCT * FROM checkout_requests)
