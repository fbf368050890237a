SELECT *
FROM catalog_items
WHERE contains(lower(item_title), 'of')
ORDER BY year_of_publication DESC, item_id
