SELECT * FROM order_lines WHERE is_rrp_sales_type = 1
