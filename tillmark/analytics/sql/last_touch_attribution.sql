FROM ${orders_with_touches}
QUALIFY row_number() OVER (PARTITION BY original_order_id, member_number ORDER BY touch_time DESC, event_id DESC) = 1
