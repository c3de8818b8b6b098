WITH records AS (
    FROM ${member_records}
    WHERE member_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY member_number ORDER BY join_time NULLS LAST, eff_reg_store NULLS LAST) = 1
), tracked AS (
    SELECT member_number, count(DISTINCT gio_id) AS ids, count(DISTINCT event_id) AS adds
    FROM ${member_links} LEFT JOIN ${completed_adds} USING (gio_id)
    GROUP BY ALL
), bought AS (
    SELECT member_number, min(date_id) AS first_purchase, max(date_id) AS last_purchase,
           count(DISTINCT original_order_id) AS order_count,
           first(store ORDER BY store_lines DESC, store) AS top_store,
           len(list_distinct(flatten(list(sub_campaigns)))) AS names
    FROM (SELECT *, count(store) OVER (PARTITION BY member_number, store) AS store_lines
          FROM ${lines_with_campaigns} WHERE purchase)
    GROUP BY ALL
), spent AS (
    SELECT member_number, sum(net) AS net FROM ${sale_lines} WHERE effective GROUP BY ALL
)
SELECT member_number, join_time, eff_reg_store, coalesce(ids, 0) AS tracking_ids, coalesce(adds, 0) AS contact_adds,
       first_purchase, last_purchase, coalesce(order_count, 0) AS orders, top_store,
       coalesce(names, 0) AS sub_campaigns, coalesce(net, 0)::DECIMAL(29, 2) AS net_sales
FROM records
LEFT JOIN tracked USING (member_number)
LEFT JOIN bought USING (member_number)
LEFT JOIN spent USING (member_number)
