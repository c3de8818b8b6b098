SELECT sub_event_name, crm_member_id, min(order_paid_time) AS initial_order_paid_time
FROM ${campaign_orders}
GROUP BY ALL
