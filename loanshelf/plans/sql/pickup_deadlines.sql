SELECT DISTINCT seq, requested_at, requested_at + INTERVAL 5 DAY AS pick_up_by FROM checkout_requests
