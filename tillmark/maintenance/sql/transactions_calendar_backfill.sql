WITH sides AS (
    SELECT false AS is_after, * FROM ${campaign_transactions}
    UNION ALL
    SELECT true, * FROM (WITH legacy_calendar AS (FROM campaign_calendar) FROM ${campaign_transactions})
), keyed AS (
    SELECT sub_event_name, bool_or(NOT is_after) AS in_before, bool_or(is_after) AS in_after,
           count(DISTINCT (is_member, is_new_member, sales, mbr_sales, new_mbr_sales, existing_mbr_sales,
                           ttl_member_shopper, pieces, new_mbr_pieces, existing_mbr_pieces)) AS variants,
           sum(sales) FILTER (NOT is_after) AS old_sales, sum(sales) FILTER (is_after) AS new_sales
    FROM sides
    WHERE event_store_type = '内场'
    GROUP BY event_name, sub_event_name, wecom_tag, event_start_dt, event_end_dt, event_brand_store_code,
             event_original_store_code, brand_store_code, original_store_code, date_id, crm_member_id,
             distributor_name, if_eff_order_tag, original_order_id, join_time
)
SELECT sub_event_name,
       count(*) FILTER (NOT in_before) AS inserted_rows,
       count(*) FILTER (NOT in_after) AS deleted_rows,
       count(*) FILTER (variants = 2) AS updated_rows,
       count(*) FILTER (in_before AND in_after AND variants = 1) AS unchanged_rows,
       coalesce(sum(old_sales), 0)::DECIMAL(29, 2) AS sales_before,
       coalesce(sum(new_sales), 0)::DECIMAL(29, 2) AS sales_after
FROM keyed
GROUP BY ALL
