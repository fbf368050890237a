WITH people AS (
    SELECT
        table_name,
        member_id AS row_key,
        email,
        greatest(length(first_name), length(last_name)) > 50
            OR greatest(length(address1), length(address2), length(email)) > 100
            OR greatest(length(post_code), length(telephone), length(username), length(password)) > 20
            OR coalesce(email NOT LIKE '%_@_%._%', false) AS invalid
    FROM (SELECT 'members' AS table_name, * FROM members UNION ALL SELECT 'archived_members', * FROM archived_members)
), judged_people AS (
    SELECT
        table_name,
        row_key,
        CASE
            WHEN invalid THEN 'invalid'
            WHEN row_key > min(row_key) OVER (PARTITION BY table_name, invalid, lower(rtrim(email, ' ')))
                THEN 'email_taken'
        END AS reason
    FROM people
), m AS (
    FROM judged_people WHERE table_name = 'members'
), i AS (
    SELECT
        'catalog_items' AS table_name,
        item_id AS row_key,
        CASE
            WHEN length(item_title) > 200 OR length(author) > 100 OR length(isbn) > 20
                OR item_type_id NOT BETWEEN 1 AND 4 OR item_status_id NOT BETWEEN 1 AND 4 THEN 'invalid'
        END AS reason
    FROM catalog_items
), l AS (
    SELECT
        'loans' AS table_name,
        loan_id AS row_key,
        CASE
            WHEN m.row_key IS NULL OR i.row_key IS NULL THEN 'missing_parent'
            WHEN coalesce(m.reason, i.reason) IS NOT NULL THEN 'parent_quarantined'
        END AS reason
    FROM loans LEFT JOIN m ON m.row_key = member_id LEFT JOIN i ON i.row_key = item_id
), f AS (
    SELECT
        'overdue_fines' AS table_name,
        overdue_fine_id AS row_key,
        CASE
            WHEN m.row_key IS NULL OR l.row_key IS NULL THEN 'missing_parent'
            WHEN coalesce(m.reason, l.reason) IS NOT NULL THEN 'parent_quarantined'
        END AS reason
    FROM overdue_fines LEFT JOIN m ON m.row_key = member_id LEFT JOIN l ON l.row_key = loan_id
), r AS (
    SELECT
        'repayments' AS table_name,
        repayment_id AS row_key,
        CASE
            WHEN repayment_method_id NOT IN (1, 2) THEN 'invalid'
            WHEN m.row_key IS NULL OR f.row_key IS NULL THEN 'missing_parent'
            WHEN coalesce(m.reason, f.reason) IS NOT NULL THEN 'parent_quarantined'
        END AS reason
    FROM repayments LEFT JOIN m ON m.row_key = member_id LEFT JOIN f ON f.row_key = overdue_fine_id
)
FROM (FROM judged_people UNION ALL FROM i UNION ALL FROM l UNION ALL FROM f UNION ALL FROM r)
WHERE reason IS NOT NULL
