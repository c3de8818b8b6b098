SELECT sub_event_name, event_store_type,
       count(DISTINCT original_order_id) FILTER (effective AND crm_member_id IS NOT NULL) AS mbr_order_cnt,
       count(DISTINCT crm_member_id) FILTER (effective) AS ttl_member_shopper,
       mbr_order_cnt / nullif(ttl_member_shopper, 0) AS orders_per_shopper
FROM ${selling_lines}
GROUP BY sub_event_name, event_store_type
