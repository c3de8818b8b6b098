WITH ordinary AS (
    FROM ${store_day_traffic} ANTI JOIN ${campaign_days} USING (store, date_id)
), compared AS (
    SELECT c.sub_event_name, t.store, t.date_id, t.traffic, avg(o.traffic) AS usual
    FROM ${campaign_days} c
    JOIN ${store_day_traffic} t USING (store, date_id)
    JOIN ordinary o ON o.store = t.store AND t.date_id - o.date_id IN (7, 14, 21, 28, 35, 42, 49, 56)
    WHERE c.sub_event_name IS NOT NULL
    GROUP BY ALL
)
SELECT sub_event_name, store, count(*) AS days, sum(traffic)::BIGINT AS traffic, sum(usual) AS baseline,
       sum(traffic) / nullif(sum(usual), 0) AS lift_ratio
FROM compared
GROUP BY ALL
