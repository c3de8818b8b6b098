WITH arrivals AS (
    SELECT 'store_daily' AS source_table, date_id, loaded_at FROM store_daily
    UNION ALL SELECT 'order_lines', date_id, loaded_at FROM order_lines
    UNION ALL SELECT 'event_log', happened_at::DATE, received_at FROM ${decoded_events} WHERE plausible
)
SELECT source_table, greatest(loaded_at::DATE - date_id, 0)::INTEGER AS days_late, count(*) AS arrived_rows,
       sum(arrived_rows) OVER (PARTITION BY source_table ORDER BY days_late)
           / sum(arrived_rows) OVER (PARTITION BY source_table) AS share_complete
FROM arrivals
WHERE date_id < DATE '2024-01-29' - 60
GROUP BY source_table, days_late
