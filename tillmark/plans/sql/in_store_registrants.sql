SELECT DISTINCT event_store_type, event_name, sub_event_name, wecom_tag, event_start_dt, event_end_dt,
       event_brand_store_code, event_original_store_code, NULL::VARCHAR AS union_id, member_detail_id,
       join_date::TIMESTAMP AS join_time, NULL::TIMESTAMP AS event_time, eff_reg_store, member_number
FROM ${campaign_joiners}
ANTI JOIN ${off_site_registrants} USING (member_number)
