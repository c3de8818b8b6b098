SELECT if(if_eff_order_tag, original_order_id, NULL) AS original_order_id, line_no,
       if(if_eff_order_tag, crm_member_id, NULL) AS crm_member_id, if_eff_order_tag
FROM order_lines
