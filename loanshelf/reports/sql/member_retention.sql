WITH people AS (
    SELECT
        member_id,
        date_trunc('month', date_joined)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY date_trunc('month', date_joined)) AS cohort_size
    FROM (FROM members UNION ALL FROM archived_members ANTI JOIN members USING (member_id))
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, date_trunc('month', date_taken_out))::INT AS months_since,
    cohort_size,
    count(DISTINCT member_id) AS active_members,
    count(DISTINCT member_id) / cohort_size AS active_share
FROM loans
JOIN people USING (member_id)
WHERE date_taken_out >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
