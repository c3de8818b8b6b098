SELECT member_number, sub_event_name, min(order_paid_time)::DATE AS initial_order_paid_time
FROM ${covered_lines}
WHERE effective
GROUP BY member_number, sub_event_name, crm_member_id
