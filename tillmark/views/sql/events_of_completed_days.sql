SELECT event_id, event_key, event_time FROM ${decoded_events} WHERE completed
