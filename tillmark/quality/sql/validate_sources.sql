WITH calendars AS (
    SELECT 'campaign_calendar' AS source_table, * FROM campaign_calendar
    UNION ALL BY NAME
    SELECT 'legacy_calendar' AS source_table, * FROM legacy_calendar
), verdicts(source_table, rule, failed) AS (
    SELECT source_table, 'bad_window', (event_start_dt <= event_end_dt) IS NOT TRUE FROM calendars
    UNION ALL SELECT source_table, 'bad_venue', (event_store_type IN ('内场', '外场')) IS NOT TRUE FROM calendars
    UNION ALL SELECT 'store_daily', 'no_date_or_store', date_id IS NULL OR brand_store_code IS NULL FROM store_daily
    UNION ALL SELECT 'order_lines', 'no_date_or_store', date_id IS NULL OR brand_store_code IS NULL FROM order_lines
    UNION ALL SELECT 'order_lines', 'bad_member_id', crm_member_id NOT SIMILAR TO '[0-9]{1,18}' FROM order_lines
    UNION ALL SELECT 'members', 'bad_member_id', member_detail_id NOT SIMILAR TO '[0-9]{1,18}' FROM members
    UNION ALL SELECT 'identities', 'bad_member_id',
                     prop_key = 'id_CRM_memberid' AND prop_value NOT SIMILAR TO '[0-9]{1,18}'
              FROM identities
    UNION ALL SELECT 'order_lines', 'unknown_member', regexp_full_match(crm_member_id, '[0-9]{1,18}')
                     AND NOT EXISTS (FROM ${member_records} WHERE member_number = try_cast(crm_member_id AS BIGINT))
              FROM order_lines
    UNION ALL SELECT 'event_log', 'bad_payload', payload IS NULL FROM ${decoded_events}
    UNION ALL SELECT 'event_log', 'bad_time', NOT plausible FROM ${decoded_events}
    UNION ALL SELECT 'order_lines', 'repeated_key',
                     count(original_order_id) OVER (PARTITION BY original_order_id, line_no) > 1
              FROM order_lines
    UNION ALL SELECT 'members', 'repeated_key', count(member_number) OVER (PARTITION BY member_number) > 1
              FROM ${member_records}
    UNION ALL SELECT 'contact_tags', 'repeated_key', count(union_id) OVER (PARTITION BY union_id) > 1 FROM contact_tags
)
SELECT source_table, rule, count(*) AS total_rows, count(*) FILTER (failed) AS failed_rows
FROM verdicts
GROUP BY ALL
