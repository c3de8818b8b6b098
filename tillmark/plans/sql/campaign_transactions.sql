WITH totals AS (
    SELECT event_store_type, event_name, sub_event_name, wecom_tag, event_start_dt, event_end_dt,
           event_brand_store_code, event_original_store_code, brand_store_code, original_store_code, date_id,
           crm_member_id, distributor_name, if_eff_order_tag, original_order_id, joiner.join_date AS join_time,
           CASE WHEN abs(sum(unpriced_sign)) < count(*) THEN sum(net) END::DECIMAL(29, 2) AS amount,
           sum(sales_qty)::BIGINT AS units
    FROM (SELECT *, unnest(if(cohort = [], [NULL], cohort)) AS joiner FROM ${lines_with_cohort})
    GROUP BY ALL
), kinds AS (
    SELECT *, crm_member_id IS NOT NULL AS by_member, join_time IS NOT NULL AS by_joiner FROM totals
)
SELECT * EXCLUDE (amount, units, by_member, by_joiner),
       if(by_member, '1', '0') AS is_member,
       if(by_joiner, '1', '0') AS is_new_member,
       amount AS sales,
       if(by_member, amount, 0) AS mbr_sales,
       if(by_joiner, amount, 0) AS new_mbr_sales,
       if(by_member AND NOT by_joiner, amount, 0) AS existing_mbr_sales,
       if(by_member AND if_eff_order_tag, 1, 0)::BIGINT AS ttl_member_shopper,
       if(by_member, units, 0) AS pieces,
       if(by_joiner, units, 0) AS new_mbr_pieces,
       if(by_member AND NOT by_joiner, units, 0) AS existing_mbr_pieces,
       '20240129' AS dl_batch_date, TIMESTAMP '2024-01-29 08:00:00' AS dl_load_time
FROM kinds
