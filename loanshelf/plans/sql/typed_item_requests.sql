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
    requested_at,
    item_title,
    type_code AS item_type_id,
    author,
    published AS year_of_publication,
    added AS date_added,
    isbn,
    status_code AS item_status_id,
    removed AS date_removed
FROM typed
