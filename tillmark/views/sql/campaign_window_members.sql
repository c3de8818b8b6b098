SELECT DISTINCT event_name, sub_event_name, wecom_tag, event_start_dt, event_end_dt, event_brand_store_code,
       event_original_store_code, event_reg_store_code, member_detail_id, join_date AS join_time, eff_reg_store
FROM ${campaign_joiners}
