SELECT * FROM ${decoded_events} WHERE completed AND event_key = 'external_user_add'
