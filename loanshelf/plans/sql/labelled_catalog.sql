SELECT
    item_id,
    item_title,
    ['Book', 'Journal', 'DVD', 'Other Media'][item_type_id] AS item_type,
    ['Available', 'On Loan', 'Overdue', 'Lost/Removed'][item_status_id] AS item_status
FROM catalog_items
WHERE item_type_id BETWEEN 1 AND 4 AND item_status_id BETWEEN 1 AND 4
