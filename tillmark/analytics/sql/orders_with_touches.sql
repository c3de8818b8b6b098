-- Member orders times their touches of the thirty days before payment; once with nulls if there are none.
SELECT o.*, event_id, touch_time, code_name
FROM (SELECT original_order_id, member_number, min(order_paid_time) AS paid_time, sum(net)::DECIMAL(29, 2) AS net_sales
      FROM ${sale_lines}
      WHERE effective AND original_order_id IS NOT NULL AND member_number IS NOT NULL
      GROUP BY ALL) o
LEFT JOIN (SELECT DISTINCT member_number, event_id, happened_at AS touch_time, code_name
           FROM ${completed_adds} JOIN ${member_links} USING (gio_id)) t
  ON t.member_number = o.member_number AND touch_time BETWEEN paid_time - INTERVAL 720 HOUR AND paid_time
