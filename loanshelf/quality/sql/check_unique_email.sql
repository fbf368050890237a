SELECT *, count(*) OVER sharers AS group_size, min(member_id) OVER sharers AS first_member_id
FROM (
    SELECT 'members' AS table_name, member_id, email FROM members
    UNION ALL SELECT 'archived_members', member_id, email FROM archived_members
)
WINDOW sharers AS (PARTITION BY table_name, lower(rtrim(email, ' ')))
QUALIFY group_size > 1
