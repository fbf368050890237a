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
), given AS (
    UNPIVOT (
        SELECT seq, member_id, COLUMNS(* EXCLUDE (seq, requested_at, request_kind, member_id, password))::VARCHAR
        FROM accepted
    ) ON COLUMNS(* EXCLUDE (seq, member_id)) INTO NAME column_name VALUE new_value
), held AS (
    UNPIVOT (SELECT member_id, COLUMNS(* EXCLUDE (member_id))::VARCHAR FROM members)
    ON COLUMNS(* EXCLUDE (member_id)) INTO NAME column_name VALUE stored_value
), steps AS (
    SELECT
        *, coalesce(lag(new_value) OVER (PARTITION BY member_id, column_name ORDER BY seq), stored_value) AS old_value
    FROM given
    LEFT JOIN held USING (member_id, column_name)
)
SELECT
    seq,
    column_name,
    member_id,
    old_value,
    new_value,
    lead(seq) OVER (PARTITION BY member_id, column_name ORDER BY seq) AS replaced_at_seq
FROM steps
WHERE old_value IS DISTINCT FROM new_value
