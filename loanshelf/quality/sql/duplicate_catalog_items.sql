SELECT item_id, min(item_id) OVER copies AS first_item_id, count(*) OVER copies AS group_size, item_title, author
FROM catalog_items
WINDOW copies AS (PARTITION BY lower(rtrim(item_title, ' ')), lower(rtrim(author, ' ')))
QUALIFY item_id > first_item_id
