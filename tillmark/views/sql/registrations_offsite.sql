SELECT event_store_type, event_name, sub_event_name, wecom_tag, event_start_dt, event_end_dt, event_brand_store_code,
       event_original_store_code, event_reg_store_code, union_id, member_detail_id, join_time, event_time,
       eff_reg_store, latest_wecom_channel_source, 1 AS is_member,
       if(join_time::DATE BETWEEN event_start_dt AND event_end_dt, 1, 0) AS is_event_new_member
FROM ${registration_events}
JOIN ${calendar_rows}
  ON upper(eff_reg_store) = event_reg_store AND latest_wecom_channel_source = wecom_tag
 AND event_time::DATE BETWEEN event_start_dt AND event_end_dt
WHERE event_store_type = '外场'
