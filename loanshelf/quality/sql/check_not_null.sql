WITH gaps AS (
    SELECT 'members' AS table_name, member_id AS row_key, NULL::VARCHAR AS kind, COLUMNS(*) IS NULL FROM members
    UNION ALL BY NAME
    SELECT 'archived_members' AS table_name, member_id AS row_key, COLUMNS(*) IS NULL FROM archived_members
    UNION ALL BY NAME
    SELECT 'catalog_items' AS table_name, item_id AS row_key, COLUMNS(*) IS NULL FROM catalog_items
    UNION ALL BY NAME
    SELECT 'loans' AS table_name, loan_id AS row_key, COLUMNS(*) IS NULL FROM loans
    UNION ALL BY NAME
    SELECT 'overdue_fines' AS table_name, overdue_fine_id AS row_key, COLUMNS(*) IS NULL FROM overdue_fines
    UNION ALL BY NAME
    SELECT 'repayments' AS table_name, repayment_id AS row_key, COLUMNS(*) IS NULL FROM repayments
    UNION ALL BY NAME
    SELECT 'item_requests' AS table_name, seq AS row_key, COLUMNS(*) IS NULL FROM item_requests
    UNION ALL BY NAME
    SELECT 'member_requests' AS table_name, seq AS row_key, request_kind AS kind, COLUMNS(*) IS NULL
    FROM member_requests
    UNION ALL BY NAME
    SELECT 'checkout_requests' AS table_name, seq AS row_key, COLUMNS(*) IS NULL FROM checkout_requests
    UNION ALL BY NAME
    SELECT 'return_requests' AS table_name, seq AS row_key, COLUMNS(*) IS NULL FROM return_requests
    UNION ALL BY NAME
    SELECT 'payment_requests' AS table_name, seq AS row_key, COLUMNS(*) IS NULL FROM payment_requests
)
SELECT DISTINCT table_name, row_key, column_name
FROM (UNPIVOT gaps ON COLUMNS(* EXCLUDE (table_name, row_key, kind)) INTO NAME column_name VALUE is_null)
WHERE is_null AND CASE
    WHEN table_name = 'return_requests' THEN true
    WHEN kind <> 'add' THEN column_name = 'member_id'
    WHEN kind = 'add' AND column_name = 'member_id' THEN false
    ELSE column_name NOT IN ('email', 'telephone', 'date_left', 'isbn', 'date_removed', 'date_returned', 'overdue_fee')
END
