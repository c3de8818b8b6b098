WITH trials AS (
    SELECT DISTINCT sub_event_name, event_store AS store, event_start_dt, event_end_dt,
           (event_end_dt - event_start_dt + 1)::INTEGER AS days,
           event_start_dt - days AS first_day, event_end_dt + days AS last_day
    FROM ${calendar_rows}
    WHERE event_store_type = '内场' AND sub_event_name IS NOT NULL AND event_store IS NOT NULL
      AND days > 0 AND last_day < DATE '2024-01-29'
), daily AS (
    SELECT store, date_id, sum(net) AS net FROM ${sale_lines} WHERE store IS NOT NULL GROUP BY ALL
), seen AS (
    SELECT t.*, d.net, d.store = t.store AS own,
           CASE WHEN date_id < event_start_dt THEN 'before' WHEN date_id > event_end_dt THEN 'after'
                WHEN date_id IS NOT NULL THEN 'during' END AS phase,
           NOT EXISTS (FROM ${campaign_days} c
                       WHERE c.store = d.store AND c.date_id BETWEEN t.first_day AND t.last_day) AS quiet
    FROM trials t LEFT JOIN daily d ON d.date_id BETWEEN t.first_day AND t.last_day
)
SELECT sub_event_name, store, event_start_dt, event_end_dt,
       sum(if(own AND phase = 'before', net, 0))::DECIMAL(29, 2) AS store_before,
       sum(if(own AND phase = 'during', net, 0))::DECIMAL(29, 2) AS store_during,
       sum(if(own AND phase = 'after', net, 0))::DECIMAL(29, 2) AS store_after,
       sum(if(quiet AND phase = 'before', net, 0))::DECIMAL(29, 2) AS control_before,
       sum(if(quiet AND phase = 'during', net, 0))::DECIMAL(29, 2) AS control_during,
       sum(if(quiet AND phase = 'after', net, 0))::DECIMAL(29, 2) AS control_after,
       CASE WHEN store_before > 0 AND control_before > 0 AND control_during > 0
            THEN store_during - store_before::DOUBLE * control_during / control_before END AS extra_during,
       CASE WHEN store_before > 0 AND control_before > 0 AND control_after > 0
            THEN store_after - store_before::DOUBLE * control_after / control_before END AS extra_after,
       extra_during + extra_after AS net_extra_sales
FROM seen
GROUP BY sub_event_name, store, event_start_dt, event_end_dt
