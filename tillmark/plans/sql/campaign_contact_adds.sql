WITH pairs AS ${adds_under_calendar}
SELECT DISTINCT * EXCLUDE (at_stand), '20240129' AS dl_batch_date, TIMESTAMP '2024-01-29 08:00:00' AS dl_load_time
FROM pairs p
WHERE at_stand
   OR event_store_type = '内场'
  AND NOT EXISTS (FROM pairs o WHERE o.at_stand AND o.unionId = p.unionId AND o.sub_event_name = p.sub_event_name)
