SELECT sub_event_name, original_order_id, line_no, date_id, order_paid_time
FROM ${covered_lines}
WHERE effective AND order_paid_time::DATE BETWEEN event_start_dt AND event_end_dt
