SELECT sub_event_name, original_order_id, line_no,
       if(effective AND member_number IS NOT NULL
          AND order_paid_time::DATE BETWEEN event_start_dt AND event_end_dt, 1, 0) AS converts
FROM ${covered_lines}
