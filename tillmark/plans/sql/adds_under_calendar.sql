-- Resolved contact adds times the calendar rows that they fall under.
SELECT event_store_type, event_name, sub_event_name, wecom_tag, event_start_dt, event_end_dt,
       event_brand_store_code, event_original_store_code, unionId, crm_member_id, event_time, store_codes,
       coalesce(event_store_type = '外场' AND wecom_tag = latest_wecom_channel_source, false) AS at_stand
FROM ${contact_add_events}
JOIN ${calendar_rows}
  ON upper(store_codes) = event_reg_store AND event_time::DATE BETWEEN event_start_dt AND event_end_dt
