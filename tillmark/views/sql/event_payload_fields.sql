SELECT event_id, store_codes, unionId, external_userId, add_way, code_name FROM ${decoded_events}
