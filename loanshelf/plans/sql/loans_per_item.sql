SELECT item_id, count(*) AS total_loans FROM loans GROUP BY item_id
