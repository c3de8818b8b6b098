SELECT r.* EXCLUDE (event_reg_store_code, latest_wecom_channel_source, is_member, is_event_new_member),
       original_order_id, order_paid_time, initial_order_paid_time, sales, is_member, is_event_new_member,
       if(order_paid_time BETWEEN event_start_dt AND event_end_dt, 1, 0) AS is_0_1_shopper
FROM ${registrations_offsite} r
LEFT JOIN ${member_campaign_orders} o
  ON o.sub_event_name = r.sub_event_name AND o.member_number = try_cast(r.member_detail_id AS BIGINT)
