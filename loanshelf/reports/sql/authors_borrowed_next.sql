WITH steps AS (
    SELECT
        member_id,
        lag(lower(rtrim(author, ' '))) OVER (PARTITION BY member_id ORDER BY date_taken_out, loan_id) AS earlier,
        lower(rtrim(author, ' ')) AS next_author
    FROM loans
    JOIN catalog_items USING (item_id)
), pairs AS (
    SELECT earlier AS author, next_author, count(DISTINCT member_id) AS borrowers, count(*) AS moves
    FROM steps
    WHERE earlier <> next_author
    GROUP BY ALL
)
SELECT
    author,
    (row_number() OVER (PARTITION BY author ORDER BY borrowers DESC, moves DESC, next_author))::INT AS place,
    next_author,
    borrowers,
    moves
FROM pairs
QUALIFY place <= 5
