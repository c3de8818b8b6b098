SELECT event_name, sub_event_name, event_store_type, wecom_tag, event_start_dt, event_end_dt,
       event_brand_store_code, event_original_store_code, event_reg_store_code,
       if(effective, crm_member_id, NULL) AS crm_member_id, if(effective, original_order_id, NULL) AS original_order_id,
       original_store_code, brand_store_code, order_paid_time::DATE AS order_paid_time, initial_order_paid_time,
       CASE WHEN abs(sum(unpriced_sign)) < count(*) THEN sum(net) END::DECIMAL(29, 2) AS sales
FROM ${covered_lines}
LEFT JOIN ${first_paid_dates_per_spelling} USING (member_number, sub_event_name)
GROUP BY ALL
