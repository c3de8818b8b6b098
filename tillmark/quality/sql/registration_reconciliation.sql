WITH joined AS (
    SELECT member_number, min(join_date) AS join_date
    FROM ${member_records}
    WHERE member_number IS NOT NULL
    GROUP BY ALL
), tracked AS (
    SELECT member_number, min(happened_at)::DATE AS tracked_date
    FROM ${completed_registrations} JOIN ${member_links} USING (gio_id)
    GROUP BY ALL
)
SELECT member_number,
       CASE WHEN joined.member_number IS NULL THEN 'no_member'
            WHEN join_date IS NULL THEN 'no_join_time'
            WHEN tracked_date IS NULL THEN 'not_tracked'
            ELSE 'other_day' END AS status,
       join_date, tracked_date
FROM joined FULL JOIN tracked USING (member_number)
WHERE join_date IS DISTINCT FROM tracked_date
  AND (join_date BETWEEN '2022-11-01' AND '2024-01-28' OR tracked_date BETWEEN '2022-11-01' AND '2024-01-28')
