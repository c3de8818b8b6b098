WITH stacked AS (
    SELECT sub_event_name, traffic AS visitors FROM ${campaign_traffic_daily}
    UNION ALL BY NAME
    SELECT sub_event_name, unionId FROM ${campaign_contact_adds}
    UNION ALL BY NAME
    SELECT sub_event_name, member_detail_id::BIGINT AS registrant, is_0_1_shopper
    FROM ${campaign_registrations}
    WHERE regexp_full_match(member_detail_id, '[0-9]{1,18}')
    UNION ALL BY NAME
    SELECT sub_event_name, original_order_id, sales AS amount, new_mbr_sales FROM ${campaign_transactions}
)
SELECT sub_event_name, coalesce(sum(visitors), 0) AS traffic, count(DISTINCT unionId) AS contacts,
       count(DISTINCT registrant) AS registrants, count(DISTINCT registrant) FILTER (is_0_1_shopper = 1) AS converted,
       count(DISTINCT original_order_id) AS orders, coalesce(sum(amount), 0)::DECIMAL(29, 2) AS sales,
       coalesce(sum(new_mbr_sales), 0)::DECIMAL(29, 2) AS new_mbr_sales,
       converted / nullif(registrants, 0) AS conversion_rate, sales / nullif(traffic, 0) AS sales_per_visitor
FROM (SELECT DISTINCT sub_event_name FROM campaign_calendar WHERE sub_event_name IS NOT NULL)
LEFT JOIN stacked USING (sub_event_name)
GROUP BY sub_event_name
