-- The orders that registrants are given, with one first date for each member number.
SELECT DISTINCT sub_event_name, member_number, original_order_id, paid_on AS order_paid_time, initial_order_paid_time,
       CASE WHEN abs(sum(unpriced_sign)) < count(*) THEN sum(net) END::DECIMAL(29, 2) AS sales
FROM (SELECT *, order_paid_time::DATE AS paid_on FROM ${covered_lines} WHERE effective)
JOIN ${first_paid_dates} USING (member_number, sub_event_name)
GROUP BY event_name, sub_event_name, event_store_type, wecom_tag, event_start_dt, event_end_dt, event_brand_store_code,
         event_original_store_code, event_reg_store_code, crm_member_id, member_number, original_order_id,
         original_store_code, brand_store_code, paid_on, initial_order_paid_time
