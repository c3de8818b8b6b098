-- The keys of each tracking id's distinct completed events, in order.
SELECT list(event_key ORDER BY event_time, event_id) AS event_keys
FROM (SELECT DISTINCT * FROM ${decoded_events} WHERE completed AND gio_id IS NOT NULL AND event_key IS NOT NULL)
GROUP BY gio_id
