SELECT original_order_id, line_no, sales_qty, order_rrp_amt, net AS net_amount FROM ${sale_lines}
