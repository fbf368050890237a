WITH held AS (
    SELECT item_id, greatest(date_added, DATE '2022-01-01') AS since, least(date_removed, DATE '2023-01-01') AS up_to
    FROM catalog_items
), lent_days AS (
    SELECT item_id, unnest(range(greatest(date_taken_out, since), least(date_returned, up_to), INTERVAL 1 DAY)) AS lent
    FROM loans
    JOIN held USING (item_id)
), counted AS (
    SELECT
        item_id,
        greatest(up_to - since, 0)::INT AS days_held,
        (SELECT count(DISTINCT lent) FROM lent_days WHERE item_id = held.item_id)::INT AS days_on_loan
    FROM held
)
SELECT
    *,
    days_on_loan / nullif(days_held, 0) AS utilisation,
    (SELECT max(date_taken_out) FROM loans WHERE item_id = counted.item_id) AS last_loan_date
FROM counted
