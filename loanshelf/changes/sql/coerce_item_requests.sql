WITH typed AS (
    SELECT DISTINCT
        *,
        try_cast(regexp_extract(item_type_id, '^ *([+-]?[0-9]+) *$', 1) AS INT) AS type_code,
        try_cast(regexp_extract(year_of_publication, '^ *([+-]?[0-9]+) *$', 1) AS INT) AS published,
        try_cast(regexp_extract(item_status_id, '^ *([+-]?[0-9]+) *$', 1) AS INT) AS status_code,
        try_cast(regexp_extract(date_added, '^ *([0-9]{4}-[0-9]{2}-[0-9]{2}) *$', 1) AS DATE) AS added,
        try_cast(regexp_extract(date_removed, '^ *([0-9]{4}-[0-9]{2}-[0-9]{2}) *$', 1) AS DATE) AS removed
    FROM item_requests
)
SELECT
    seq,
    type_code AS item_type_id,
    published AS year_of_publication,
    added AS date_added,
    status_code AS item_status_id,
    removed AS date_removed,
    concat_ws(
        ',',
        if(t.date_added IS NOT NULL AND added IS NULL, 'date_added', NULL),
        if(t.date_removed IS NOT NULL AND removed IS NULL, 'date_removed', NULL),
        if(t.item_status_id IS NOT NULL AND status_code IS NULL, 'item_status_id', NULL),
        if(t.item_type_id IS NOT NULL AND type_code IS NULL, 'item_type_id', NULL),
        if(t.year_of_publication IS NOT NULL AND published IS NULL, 'year_of_publication', NULL)
    ) AS unreadable
FROM typed t
