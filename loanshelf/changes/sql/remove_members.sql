WITH asked AS (
    SELECT DISTINCT seq, member_id FROM member_requests WHERE request_kind = 'remove'
), named AS (
    SELECT member_id FROM loans UNION SELECT member_id FROM overdue_fines UNION SELECT member_id FROM repayments
), leavers AS (
    SELECT m.*, first_seq
    FROM members m
    JOIN (SELECT member_id, min(seq) AS first_seq FROM asked GROUP BY member_id) USING (member_id)
    ANTI JOIN named USING (member_id)
    ANTI JOIN archived_members USING (member_id)
    ANTI JOIN archived_members a ON lower(rtrim(a.email, ' ')) IS NOT DISTINCT FROM lower(rtrim(m.email, ' '))
    QUALIFY first_seq = min(first_seq) OVER (PARTITION BY lower(rtrim(m.email, ' ')))
), judged AS (
    SELECT
        seq,
        CASE
            WHEN NOT EXISTS (FROM members WHERE member_id = asked.member_id) OR seq > first_seq THEN 'unknown_member'
            WHEN member_id IN (FROM named) THEN 'referenced'
            WHEN seq = first_seq THEN 'archived'
            ELSE 'archive_conflict'
        END AS outcome,
        member_id
    FROM asked
    LEFT JOIN leavers USING (member_id)
)
SELECT *, CASE WHEN outcome = 'archived' THEN DATE '2023-04-01' END AS date_left
FROM judged
