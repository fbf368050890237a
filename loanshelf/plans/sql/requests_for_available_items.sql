SELECT DISTINCT seq, member_id, item_id
FROM checkout_requests
WHERE item_id IN (SELECT item_id FROM catalog_items WHERE item_status_id = 1)
