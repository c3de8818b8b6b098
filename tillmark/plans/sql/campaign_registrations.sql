WITH registrants AS (FROM ${in_store_registrants} UNION ALL FROM ${off_site_registrants})
SELECT DISTINCT * EXCLUDE (member_number),
       if(member_detail_id IS NULL, 0, 1) AS is_member,
       if(join_time::DATE BETWEEN event_start_dt AND event_end_dt, 1, 0) AS is_event_new_member,
       if(order_paid_time BETWEEN event_start_dt AND event_end_dt, 1, 0) AS is_0_1_shopper,
       '20240129' AS dl_batch_date, TIMESTAMP '2024-01-29 08:00:00' AS dl_load_time
FROM registrants
LEFT JOIN ${member_campaign_orders} USING (sub_event_name, member_number)
