SELECT *, row_number() OVER (PARTITION BY sub_event_name, member_number
                             ORDER BY paid_time NULLS LAST, original_order_id) AS shopper_rank
FROM (SELECT sub_event_name, member_number, original_order_id, min(order_paid_time) AS paid_time
      FROM ${covered_lines}
      WHERE sub_event_name IS NOT NULL AND member_number IS NOT NULL AND original_order_id IS NOT NULL
      GROUP BY ALL)
