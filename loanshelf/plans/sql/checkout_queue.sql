SELECT *, row_number() OVER (ORDER BY seq) AS ticket
FROM (SELECT DISTINCT seq, member_id, item_id FROM checkout_requests)
