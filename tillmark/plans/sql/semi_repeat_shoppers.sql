SELECT *
FROM ${campaign_orders}
WHERE crm_member_id IS NOT NULL
QUALIFY bool_or(order_paid_time <> initial_order_paid_time) OVER (PARTITION BY crm_member_id)
