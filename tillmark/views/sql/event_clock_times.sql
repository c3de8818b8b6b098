SELECT event_id, event_time, if(plausible, happened_at, NULL) AS happened_at FROM ${decoded_events}
