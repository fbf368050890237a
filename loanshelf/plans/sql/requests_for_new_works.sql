SELECT DISTINCT seq, item_title, author
FROM item_requests r
ANTI JOIN catalog_items i
    ON lower(rtrim(i.item_title, ' ')) = lower(rtrim(r.item_title, ' '))
    AND lower(rtrim(i.author, ' ')) = lower(rtrim(r.author, ' '))
