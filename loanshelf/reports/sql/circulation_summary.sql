WITH labelled AS (
    SELECT
        loans.*,
        strftime(date_taken_out, '%Y-%m') AS month_label,
        if(item_type_id BETWEEN 1 AND 4, ['Book', 'Journal', 'DVD', 'Other Media'][item_type_id], 'Unknown') AS label
    FROM loans
    LEFT JOIN catalog_items USING (item_id)
)
SELECT
    coalesce(month_label, 'All') AS loan_month,
    coalesce(label, 'All') AS item_type,
    count(*) AS total_loans,
    count(DISTINCT member_id) AS borrowers,
    count(*) FILTER (date_returned IS NULL) AS still_open,
    count(*) FILTER (date_returned > due_date) AS returned_late,
    avg(date_returned - date_taken_out) FILTER (date_returned >= date_taken_out) AS mean_days_kept
FROM labelled
GROUP BY CUBE (month_label, label)
HAVING count(*) > 0
