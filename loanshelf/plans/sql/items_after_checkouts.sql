SELECT * REPLACE (
    if(
        item_status_id = 1 AND item_id IN (
            SELECT item_id
            FROM checkout_requests
            SEMI JOIN members USING (member_id)
            WHERE date_taken_out IS NOT NULL AND due_date IS NOT NULL
        ),
        2,
        item_status_id
    ) AS item_status_id
)
FROM catalog_items
