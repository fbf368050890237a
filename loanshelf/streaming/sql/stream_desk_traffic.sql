SELECT feed, date_trunc('hour', requested_at) AS hour_start, count(DISTINCT seq) AS requests
FROM (
    SELECT 'checkout' AS feed, seq, requested_at FROM checkout_requests
    UNION ALL SELECT 'return', seq, requested_at FROM return_requests
    UNION ALL SELECT 'payment', seq, requested_at FROM payment_requests
)
GROUP BY ALL
