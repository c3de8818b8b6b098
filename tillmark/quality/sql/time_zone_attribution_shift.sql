-- Reckoning days eight hours ahead is the same as moving every event eight hours later.
WITH shifted AS (
    SELECT * REPLACE (event_time + 28800 AS event_time) FROM event_log WHERE event_time BETWEEN 0 AND 9e12
),
in_utc AS ${campaign_contact_adds},
in_stores AS (
    WITH event_log AS (FROM shifted)
    SELECT * REPLACE (event_time - INTERVAL 8 HOUR AS event_time) FROM ${campaign_contact_adds}
), kinds AS (
    SELECT 'utc' AS kind, * FROM in_utc
    UNION ALL SELECT 'local', * FROM in_stores
    UNION ALL SELECT 'only utc', * FROM (FROM in_utc EXCEPT FROM in_stores)
    UNION ALL SELECT 'only local', * FROM (FROM in_stores EXCEPT FROM in_utc)
)
SELECT sub_event_name, event_store_type,
       count(*) FILTER (kind = 'utc') AS utc_rows, count(*) FILTER (kind = 'local') AS local_rows,
       count(*) FILTER (kind = 'only utc') AS only_utc, count(*) FILTER (kind = 'only local') AS only_local
FROM kinds
GROUP BY ALL
