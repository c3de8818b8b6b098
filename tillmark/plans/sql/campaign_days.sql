-- The days on which a store had an in-store campaign, once per sub-campaign.
SELECT DISTINCT sub_event_name, event_store AS store,
       unnest(generate_series(event_start_dt, event_end_dt, INTERVAL 1 DAY))::DATE AS date_id
FROM ${calendar_rows}
WHERE event_store_type = '内场' AND event_store IS NOT NULL AND event_start_dt <= event_end_dt
