WITH looked_up(lookup, key, matches) AS (
    SELECT 'event_member', gio_id, (SELECT count(*) FROM ${member_id_rows} i WHERE i.gio_id = e.gio_id) FROM event_log e
    UNION ALL
    SELECT 'event_union', gio_id, (SELECT count(*) FROM ${union_id_rows} i WHERE i.gio_id = e.gio_id) FROM event_log e
    UNION ALL
    SELECT 'contact_tag', unionId, (SELECT count(*) FROM contact_tags WHERE union_id = unionId)
    FROM ${decoded_events}
    WHERE event_key = 'external_user_add'
    UNION ALL
    SELECT 'line_member', buyer::VARCHAR, (SELECT count(*) FROM ${member_records} WHERE member_number = buyer)
    FROM (SELECT CASE WHEN regexp_full_match(crm_member_id, '[0-9]{1,18}') THEN crm_member_id::BIGINT END AS buyer
          FROM order_lines)
)
SELECT lookup, count(*) AS source_rows, count(*) - count(key) AS null_key_rows,
       count(key) FILTER (matches = 0) AS unmatched_rows, count(*) FILTER (matches = 1) AS single_rows,
       count(*) FILTER (matches > 1) AS multiplied_rows, sum(greatest(matches, 1))::BIGINT AS result_rows,
       max(matches) AS max_matches, max(sharing) AS hottest_key_rows
FROM (SELECT *, count(key) OVER (PARTITION BY lookup, key) AS sharing FROM looked_up)
GROUP BY ALL
