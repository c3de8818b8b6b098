SELECT original_order_id, line_no, crm_member_id, if(crm_member_id IS NULL, 0, 1) AS is_member FROM order_lines
