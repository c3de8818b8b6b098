-- Every delivery of an event with its time, its payload fields and what is known about them.
SELECT *,
       CASE WHEN event_time BETWEEN -9e12 AND 9e12 THEN make_timestamp(event_time * 1000000) END AS happened_at,
       coalesce(event_time >= 0 AND happened_at < TIMESTAMP '2024-01-29', false) AS completed,
       coalesce(event_time > 0 AND happened_at <= received_at, false) AS plausible,
       coalesce(received_at BETWEEN happened_at AND happened_at + INTERVAL 72 HOUR, false) AS timely,
       payload ->> 'store_codes' AS store_codes,
       payload ->> 'unionId' AS unionId,
       payload ->> 'external_userId' AS external_userId,
       payload ->> 'add_way' AS add_way,
       payload ->> 'code_name' AS code_name
FROM (SELECT *, CASE WHEN json_type(try_cast(attributes AS JSON)) = 'OBJECT' THEN attributes END AS payload
      FROM event_log)
