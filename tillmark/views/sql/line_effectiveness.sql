SELECT original_order_id, line_no, if_eff_order_tag, coalesce(if_eff_order_tag, false) AS effective FROM order_lines
