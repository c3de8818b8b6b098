SELECT event_name, member_number, min(join_time) AS join_time, min(join_date) AS join_date
FROM ${campaign_joiners}
WHERE event_name IS NOT NULL AND member_number IS NOT NULL
GROUP BY ALL
