SELECT DISTINCT event_name, sub_event_name, wecom_tag, event_start_dt, event_end_dt, event_brand_store_code,
       event_original_store_code, member_detail_id, join_date, eff_reg_store
FROM ${campaign_joiners}
WHERE event_original_store_code IS NOT NULL
