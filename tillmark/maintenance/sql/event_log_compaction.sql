SELECT if(plausible, happened_at::DATE, NULL) AS event_date, event_key,
       count(DISTINCT event_id) AS events, count(*) - count(DISTINCT event_id) AS replays_removed,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM ${decoded_events}
GROUP BY ALL
