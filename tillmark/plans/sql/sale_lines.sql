-- Lines that count as sales, with the terms that the other statements use.
SELECT *,
       CASE WHEN regexp_full_match(crm_member_id, '[0-9]{1,18}') THEN crm_member_id::BIGINT END AS member_number,
       coalesce(if_eff_order_tag, false) AS effective,
       coalesce(if_eff_order_tag AND sales_qty > 0 AND date_id IS NOT NULL, false) AS purchase,
       coalesce(CASE sign(sales_qty) WHEN 1 THEN order_rrp_amt WHEN -1 THEN -abs(order_rrp_amt) END, 0) AS net,
       CASE WHEN order_rrp_amt IS NULL THEN coalesce(sign(sales_qty), 0) ELSE 0 END AS unpriced_sign,
       upper(brand_store_code) AS till,
       upper(original_store_code) AS store
FROM order_lines
WHERE is_rrp_sales_type = 1
