WITH strays AS (
    SELECT l.*,
           (SELECT {name: c.sub_event_name,
                    days: l.date_id - if(l.date_id > c.event_end_dt, c.event_end_dt, c.event_start_dt)} AS pick
            FROM ${calendar_rows} c
            WHERE c.event_store_type = '外场' AND c.sub_event_name IS NOT NULL AND c.event_start_dt <= c.event_end_dt
              AND c.event_till = l.till AND c.event_store = l.store
            ORDER BY greatest(l.date_id - c.event_end_dt, c.event_start_dt - l.date_id),
                     l.date_id < c.event_start_dt, c.sub_event_name
            LIMIT 1) AS nearest
    FROM ${lines_with_campaigns} l
    WHERE covering = [] AND date_id IS NOT NULL
)
SELECT nearest.name AS sub_event_name, nearest.days::INTEGER AS days_outside, count(*) AS lines,
       count(DISTINCT original_order_id) AS orders, sum(net)::DECIMAL(29, 2) AS net_sales
FROM strays
WHERE nearest IS NOT NULL
GROUP BY ALL
