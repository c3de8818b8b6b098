SELECT member_number, sub_event_name, min(order_paid_time)::DATE AS initial_order_paid_time
FROM ${covered_lines}
WHERE effective AND member_number IS NOT NULL AND sub_event_name IS NOT NULL
GROUP BY ALL
