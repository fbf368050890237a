SELECT DISTINCT *
FROM (
    SELECT 'members' AS table_name, member_id AS row_key, email FROM members
    UNION ALL SELECT 'archived_members', member_id, email FROM archived_members
    UNION ALL SELECT 'member_requests', seq, email FROM member_requests
)
WHERE email NOT LIKE '%_@_%._%'
