WITH adds AS (
    SELECT DISTINCT event_id, unionId, store_codes, happened_at,
           (SELECT held FROM ${valid_changes} WHERE union_id = unionId AND changed_at <= happened_at
            ORDER BY changed_at DESC, change_id DESC LIMIT 1) AS tag_at_event
    FROM ${completed_adds}
)
SELECT event_id, sub_event_name, unionId, tag_at_event,
       if(bool_or(event_store_type = '外场' AND wecom_tag = tag_at_event), '外场', '内场') AS venue_at_event,
       if(bool_or(event_store_type = '外场' AND wecom_tag = wecom_channel_source), '外场', '内场') AS venue_now
FROM adds
JOIN ${calendar_rows}
  ON upper(store_codes) = event_reg_store AND happened_at::DATE BETWEEN event_start_dt AND event_end_dt
LEFT JOIN contact_tags ON union_id = unionId
WHERE sub_event_name IS NOT NULL
GROUP BY ALL
