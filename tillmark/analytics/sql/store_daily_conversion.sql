WITH sold AS (
    SELECT store, date_id, count(DISTINCT original_order_id) AS order_count
    FROM ${sale_lines}
    WHERE purchase AND store IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT store, date_id, traffic, coalesce(order_count, 0) AS orders
    FROM ${store_day_traffic} FULL JOIN sold USING (store, date_id)
)
SELECT *, if(traffic > 0, orders / traffic, NULL) AS conversion,
       (SELECT sum(w.orders) / sum(w.traffic) FROM days w
        WHERE w.store = d.store AND w.traffic > 0 AND w.date_id BETWEEN d.date_id - 6 AND d.date_id) AS conversion_7d,
       EXISTS (FROM ${campaign_days} c WHERE c.store = d.store AND c.date_id = d.date_id) AS in_campaign
FROM days d
