WITH asked AS (
    SELECT r.*, item_title, item_status_id = 1 AND seq = min(seq) OVER (PARTITION BY item_id) AS served
    FROM (SELECT DISTINCT * FROM checkout_requests) r
    JOIN catalog_items USING (item_id)
    SEMI JOIN members USING (member_id)
    WHERE date_taken_out IS NOT NULL AND due_date IS NOT NULL
), still_out AS (
    SELECT item_id, max(due_date) AS due_date FROM loans WHERE date_returned IS NULL GROUP BY ALL
)
SELECT
    item_id,
    refused.item_title,
    count(*) AS refused_requests,
    count(DISTINCT refused.member_id) FILTER (refused.member_id IS DISTINCT FROM winner.member_id) AS waiting_members,
    min(refused.requested_at) AS first_refused_at,
    coalesce(winner.due_date, still_out.due_date) AS expected_back
FROM asked refused
LEFT JOIN (FROM asked WHERE served) winner USING (item_id)
LEFT JOIN still_out USING (item_id)
WHERE NOT refused.served
GROUP BY ALL
