WITH screened AS (
    SELECT DISTINCT
        seq,
        email,
        username,
        lower(rtrim(email, ' ')) AS email_key,
        (first_name || last_name || address1 || address2 || post_code || username || password) IS NOT NULL
            AND dob IS NOT NULL AND date_joined IS NOT NULL
            AND greatest(length(first_name), length(last_name), 0) <= 50
            AND greatest(length(address1), length(address2), length(email), 0) <= 100
            AND greatest(length(post_code), length(telephone), length(username), length(password), 0) <= 20
            AND coalesce(email LIKE '%_@_%._%', true) AS is_valid
    FROM member_requests
    WHERE request_kind = 'add'
), judged AS (
    SELECT
        *,
        CASE
            WHEN NOT is_valid THEN 'invalid'
            WHEN seq > min(seq) OVER (PARTITION BY is_valid, email_key) THEN 'email_taken'
            WHEN EXISTS (FROM members m WHERE lower(rtrim(m.email, ' ')) IS NOT DISTINCT FROM email_key)
                THEN 'email_taken'
            ELSE 'added'
        END AS outcome
    FROM screened
)
SELECT
    seq,
    outcome,
    CASE WHEN outcome = 'added' THEN
        (SELECT coalesce(max(member_id), 0) FROM (FROM members UNION ALL FROM archived_members))
        + row_number() OVER (PARTITION BY outcome ORDER BY seq)
    END AS member_id,
    email,
    username
FROM judged
