SELECT DISTINCT event_store_type, event_name, sub_event_name, wecom_tag, event_start_dt, event_end_dt,
       event_brand_store_code, event_original_store_code, union_id, member_detail_id, join_time, event_time,
       eff_reg_store, try_cast(member_detail_id AS BIGINT) AS member_number
FROM ${registration_events}
JOIN ${calendar_rows}
  ON upper(eff_reg_store) = event_reg_store AND latest_wecom_channel_source = wecom_tag
 AND event_time::DATE BETWEEN event_start_dt AND event_end_dt
WHERE event_store_type = '外场'
