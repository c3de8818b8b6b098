SELECT original_order_id, line_no, date_id, member_number, sub_event_name, event_store_type FROM ${covered_lines}
