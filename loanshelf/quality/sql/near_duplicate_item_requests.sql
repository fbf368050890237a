WITH asked AS (
    SELECT DISTINCT seq, item_title, lower(rtrim(item_title, ' ')) AS title, lower(rtrim(author, ' ')) AS writer
    FROM item_requests
), held AS (
    SELECT item_id, item_title, lower(rtrim(item_title, ' ')) AS title, lower(rtrim(author, ' ')) AS writer
    FROM catalog_items
)
SELECT
    seq,
    a.item_title AS requested_title,
    min(item_id) AS item_id,
    arg_min(h.item_title, item_id) AS catalog_title,
    count(*) AS near_matches
FROM (FROM asked ANTI JOIN held USING (title, writer)) a
JOIN held h USING (writer)
-- DuckDB's levenshtein counts bytes, so the edit is looked for at each position.
WHERE abs(length(a.title) - length(h.title)) <= 1 AND list_bool_or([
    a.title[1:p] = h.title[1:p]
        AND a.title[p + 1 + (length(a.title) >= length(h.title))::INT:]
            = h.title[p + 1 + (length(h.title) >= length(a.title))::INT:]
    FOR p IN range(greatest(length(a.title), length(h.title)))
])
GROUP BY seq, a.item_title
