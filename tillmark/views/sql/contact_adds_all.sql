SELECT DISTINCT 'all' AS event_store_type, a.* EXCLUDE (event_store_type, at_stand)
FROM ${adds_under_calendar} a
WHERE a.event_store_type = '内场'
