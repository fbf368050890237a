SELECT code::INT AS item_type_id, count(item_id) AS available_items
FROM range(1, 5) AS codes(code)
LEFT JOIN catalog_items ON item_type_id = code AND item_status_id = 1
GROUP BY code
