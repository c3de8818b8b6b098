WITH days AS (
    SELECT DISTINCT sub_event_name,
           unnest(generate_series(event_start_dt, event_end_dt, INTERVAL 1 DAY))::DATE AS date_id
    FROM campaign_calendar
    WHERE sub_event_name IS NOT NULL AND event_start_dt <= event_end_dt
), sold AS (
    SELECT sub_event_name, date_id, sum(net) AS amount FROM ${credited_lines} GROUP BY ALL
), reached AS (
    SELECT sub_event_name, date_id, count(*) AS shoppers
    FROM (SELECT sub_event_name, member_number, min(date_id) AS date_id FROM ${credited_lines}
          WHERE purchase AND member_number IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT sub_event_name, date_id, (row_number() OVER so_far)::INTEGER AS day_no,
       coalesce(amount, 0)::DECIMAL(29, 2) AS net_sales, coalesce(shoppers, 0) AS first_time_shoppers,
       (sum(net_sales) OVER so_far)::DECIMAL(29, 2) AS cum_net_sales,
       (sum(first_time_shoppers) OVER so_far)::BIGINT AS cum_shoppers
FROM days
LEFT JOIN sold USING (sub_event_name, date_id)
LEFT JOIN reached USING (sub_event_name, date_id)
WHERE date_id < DATE '2024-01-29'
WINDOW so_far AS (PARTITION BY sub_event_name ORDER BY date_id)
