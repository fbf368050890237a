SELECT
    item_id,
    item_type_id,
    (count(*) FILTER (item_status_id = 1) OVER (PARTITION BY item_type_id))::INT AS available_of_type
FROM catalog_items
