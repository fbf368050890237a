SELECT * FROM catalog_items ORDER BY year_of_publication DESC, item_id
