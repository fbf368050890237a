WITH typed AS (
    SELECT DISTINCT
        *,
        try_cast(regexp_extract(item_type_id, '^ *([+-]?[0-9]+) *$', 1) AS INT) AS type_code,
        try_cast(regexp_extract(year_of_publication, '^ *([+-]?[0-9]+) *$', 1) AS INT) AS published,
        try_cast(regexp_extract(item_status_id, '^ *([+-]?[0-9]+) *$', 1) AS INT) AS status_code,
        try_cast(regexp_extract(date_added, '^ *([0-9]{4}-[0-9]{2}-[0-9]{2}) *$', 1) AS DATE) AS added,
        try_cast(regexp_extract(date_removed, '^ *([0-9]{4}-[0-9]{2}-[0-9]{2}) *$', 1) AS DATE) AS removed
    FROM item_requests
), screened AS (
    SELECT
        *,
        [lower(rtrim(item_title, ' ')), lower(rtrim(author, ' '))] AS work_key,
        coalesce(
            type_code BETWEEN 1 AND 4 AND status_code BETWEEN 1 AND 4 AND published IS NOT NULL AND added IS NOT NULL
            AND (date_removed IS NULL OR removed IS NOT NULL)
            AND length(item_title) <= 200 AND length(author) <= 100 AND coalesce(length(isbn), 0) <= 20,
            false
        ) AS is_valid
    FROM typed
), judged AS (
    SELECT
        *,
        CASE
            WHEN NOT is_valid THEN 'invalid'
            WHEN seq > min(seq) OVER (PARTITION BY is_valid, work_key) THEN 'duplicate'
            WHEN work_key IN (SELECT [lower(rtrim(item_title, ' ')), lower(rtrim(author, ' '))] FROM catalog_items)
                THEN 'duplicate'
            ELSE 'added'
        END AS outcome
    FROM screened
), stored AS (
    SELECT
        seq,
        (SELECT coalesce(max(item_id), 0) FROM catalog_items) + row_number() OVER (ORDER BY seq) AS item_id,
        type_code AS item_type_id,
        published AS year_of_publication,
        added AS date_added,
        status_code AS item_status_id
    FROM judged
    WHERE outcome = 'added'
)
SELECT seq, outcome, item_id, item_title, author, stored.* EXCLUDE (seq, item_id)
FROM judged
LEFT JOIN stored USING (seq)
