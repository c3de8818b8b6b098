SELECT rank() OVER (ORDER BY sub_event_name NULLS LAST, crm_member_id NULLS LAST, order_paid_time NULLS LAST)
           AS sort_rank,
       sub_event_name, crm_member_id, order_paid_time, event_store_type, original_order_id, sales
FROM ${campaign_orders}
