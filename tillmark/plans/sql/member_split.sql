-- Totals of a relation `judged`, in which `times_new` says how often a line counts as a new member's.
SELECT sub_event_name, event_store_type,
       count(DISTINCT member_number) FILTER (times_new > 0 AND effective) AS new_shoppers,
       sum(net * times_new::DECIMAL(19, 0))::DECIMAL(29, 2) AS new_mbr_sales,
       sum(if(times_new = 0 AND crm_member_id IS NOT NULL, net, 0))::DECIMAL(29, 2) AS existing_mbr_sales,
       coalesce(sum(sales_qty * times_new), 0)::BIGINT AS new_mbr_pieces,
       coalesce(sum(sales_qty) FILTER (times_new = 0 AND crm_member_id IS NOT NULL), 0)::BIGINT AS existing_mbr_pieces
FROM judged
GROUP BY ALL
