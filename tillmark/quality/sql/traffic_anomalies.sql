WITH days AS (
    SELECT counter_id, date_id, sum(traffic_amt)::BIGINT AS traffic FROM ${traffic_rows} GROUP BY ALL
), judged AS (
    SELECT d.counter_id, d.date_id, d.traffic, median(h.traffic)::DOUBLE AS usual
    FROM (SELECT *, date_id - 7 * unnest(range(1, 9))::INTEGER AS earlier FROM days) d
    JOIN days h ON h.counter_id = d.counter_id AND h.date_id = d.earlier
    GROUP BY ALL
    HAVING count(*) >= 4
)
SELECT *, if(traffic > usual, 'spike', 'drop') AS kind
FROM judged
WHERE usual > 0 AND (traffic > 3 * usual OR 3 * traffic < usual)
