SELECT lower(rtrim(author, ' ')) AS author, count(*) AS estimated_loans, (sum(count(*)) OVER ())::BIGINT AS all_loans
FROM loans
JOIN catalog_items USING (item_id)
GROUP BY 1
QUALIFY estimated_loans * 1000 >= all_loans
