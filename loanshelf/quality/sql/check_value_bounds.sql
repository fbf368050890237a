WITH limits (column_name, size_limit) AS (
    VALUES
        ('item_title', 200), ('address1', 100), ('address2', 100), ('email', 100), ('author', 100),
        ('first_name', 50), ('last_name', 50),
        ('post_code', 20), ('telephone', 20), ('username', 20), ('password', 20), ('isbn', 20),
        ('amount_repaid', 8)
), texts AS (
    SELECT 'members' AS table_name, member_id AS row_key, COLUMNS(*)::VARCHAR FROM members
    UNION ALL BY NAME
    SELECT 'archived_members' AS table_name, member_id AS row_key, COLUMNS(*)::VARCHAR FROM archived_members
    UNION ALL BY NAME
    SELECT 'catalog_items' AS table_name, item_id AS row_key, COLUMNS(*)::VARCHAR FROM catalog_items
    UNION ALL BY NAME
    SELECT 'member_requests' AS table_name, seq AS row_key, COLUMNS(*)::VARCHAR FROM member_requests
    UNION ALL BY NAME
    SELECT 'item_requests' AS table_name, seq AS row_key, COLUMNS(*)::VARCHAR FROM item_requests
    UNION ALL BY NAME
    SELECT 'payment_requests' AS table_name, seq AS row_key, floor(abs(amount_repaid))::VARCHAR AS amount_repaid
    FROM payment_requests
)
SELECT DISTINCT table_name, row_key, column_name, length(content)::INT AS actual_size, size_limit
FROM (UNPIVOT texts ON COLUMNS(* EXCLUDE (table_name, row_key)) INTO NAME column_name VALUE content)
JOIN limits USING (column_name)
WHERE length(content) > size_limit
