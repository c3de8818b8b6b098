SELECT counter_id, TIMESTAMP '2024-01-29 08:00:00' AS dl_load_time,
       floor(epoch(dl_load_time - max(loaded_at)))::BIGINT AS seconds_stale
FROM store_daily
WHERE loaded_at <= dl_load_time
GROUP BY counter_id
