WITH numbered AS MATERIALIZED (
    SELECT *, greatest(event_end_dt - event_start_dt + 1, 0)::INTEGER AS window_days, row_number() OVER () AS place
    FROM campaign_calendar
), pairs AS (
    SELECT a.*, b.sub_event_name AS other_name, b.event_store_type AS other_venue,
           a.place <> b.place AND a.window_days > 0 AND b.window_days > 0
               AND a.event_start_dt <= b.event_end_dt AND b.event_start_dt <= a.event_end_dt AS clashes
    FROM numbered a LEFT JOIN numbered b ON upper(a.reg_store_code) = upper(b.reg_store_code)
)
SELECT * EXCLUDE (place)
FROM (SELECT * EXCLUDE (other_name, other_venue, clashes),
             count(*) FILTER (clashes AND other_name = sub_event_name AND other_venue = event_store_type)
                 AS same_venue_clashes,
             count(DISTINCT other_name) FILTER (clashes AND other_name IS DISTINCT FROM sub_event_name)
                 AS other_sub_campaigns,
             count(*) FILTER (other_name = sub_event_name AND other_venue = '内场') AS instore_rows
      FROM pairs
      GROUP BY ALL)
