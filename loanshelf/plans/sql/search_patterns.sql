SELECT DISTINCT seq, '%' || regexp_replace(item_title, '[\[%_]', '[\0]', 'g') || '%' AS pattern FROM item_requests
