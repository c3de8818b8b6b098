SELECT * FROM event_log WHERE event_key = 'registerSuccess'
