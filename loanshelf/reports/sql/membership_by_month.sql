WITH people AS (
    SELECT
        date_trunc('month', date_joined)::DATE AS joined,
        CASE WHEN date_left IS NOT NULL THEN date_trunc('month', greatest(date_left, date_joined))::DATE END AS gone
    FROM (FROM members UNION ALL FROM archived_members ANTI JOIN members USING (member_id))
), months AS (
    SELECT unnest(generate_series(min(joined), max(greatest(joined, gone)), INTERVAL 1 MONTH))::DATE AS month_start
    FROM people
)
SELECT
    month_start,
    (SELECT count(*) FROM people WHERE joined = month_start) AS joiners,
    (SELECT count(*) FROM people WHERE gone = month_start) AS leavers,
    (SELECT count(*) FROM people WHERE joined <= month_start AND coalesce(gone > month_start, true)) AS members_at_end
FROM months
