WITH judged AS (
    SELECT *, if(member_number IN (SELECT member_number FROM ${off_site_registrants}), 1, 0) AS times_new
    FROM ${covered_lines}
    WHERE event_store_type = '外场'
)
FROM ${member_split}
