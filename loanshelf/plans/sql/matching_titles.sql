SELECT item_id, item_title FROM catalog_items WHERE lower(item_title) LIKE '%l_ntern%'
