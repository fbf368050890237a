WITH counted AS (
    SELECT year(date_taken_out)::INT AS loan_year, item_id, count(*) AS n, count(DISTINCT member_id) AS borrowers
    FROM loans
    GROUP BY ALL
)
SELECT
    loan_year,
    ['Book', 'Journal', 'DVD', 'Other Media'][item_type_id] AS item_type,
    (row_number() OVER (PARTITION BY loan_year, item_type_id ORDER BY n DESC, borrowers DESC, item_id))::INT AS place,
    item_id,
    item_title,
    n AS total_loans,
    borrowers
FROM counted
JOIN catalog_items USING (item_id)
WHERE item_type_id BETWEEN 1 AND 4
QUALIFY place <= 10
