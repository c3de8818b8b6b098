SELECT event_id, unionId, sub_event_name, wecom_tag
FROM ${completed_adds}
JOIN ${calendar_rows}
  ON upper(store_codes) = event_reg_store AND happened_at::DATE BETWEEN event_start_dt AND event_end_dt
SEMI JOIN contact_tags ON union_id = unionId AND wecom_channel_source = wecom_tag
WHERE event_store_type = '外场'
