WITH readings AS (
    SELECT DISTINCT counter_id, date_id, min(store) OVER (PARTITION BY counter_id) AS store
    FROM ${traffic_rows}
    WHERE traffic_amt > 0
), gaps AS (
    SELECT counter_id, store, date_id + 1 AS first_day,
           lead(date_id) OVER (PARTITION BY counter_id ORDER BY date_id) - 1 AS last_day
    FROM readings
)
SELECT *, (last_day - first_day + 1)::INTEGER AS days,
       (SELECT count(DISTINCT date_id) FROM ${campaign_days} c
        WHERE c.store = gaps.store AND date_id BETWEEN first_day AND last_day)::INTEGER AS campaign_days
FROM gaps
WHERE first_day <= last_day
