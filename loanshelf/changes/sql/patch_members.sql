WITH sound AS (
    SELECT DISTINCT *, lower(rtrim(email, ' ')) AS email_key
    FROM member_requests
    SEMI JOIN members USING (member_id)
    WHERE request_kind = 'update'
        AND greatest(length(first_name), length(last_name), 0) <= 50
        AND greatest(length(address1), length(address2), length(email), 0) <= 100
        AND greatest(length(post_code), length(telephone), length(username), length(password), 0) <= 20
        AND coalesce(email LIKE '%_@_%._%', true)
), holders AS (
    SELECT lower(rtrim(email, ' ')) AS email_key, member_id FROM members
), owners AS (
    FROM holders
    UNION ALL
    SELECT email_key, arg_min(member_id, seq) FROM sound ANTI JOIN holders USING (email_key) GROUP BY email_key
), accepted AS (
    SELECT * EXCLUDE (email_key)
    FROM sound s
    WHERE email IS NULL OR EXISTS (FROM owners WHERE email_key = s.email_key AND member_id = s.member_id)
), versions AS (
    SELECT *, (SELECT coalesce(min(seq), 0) - 1 FROM accepted) AS seq FROM members
    UNION ALL BY NAME
    SELECT * EXCLUDE (requested_at, request_kind) FROM accepted
)
SELECT member_id, arg_max(COLUMNS(* EXCLUDE (member_id, seq, password)), seq), count(*) - 1 AS updates_applied
FROM versions
GROUP BY member_id
