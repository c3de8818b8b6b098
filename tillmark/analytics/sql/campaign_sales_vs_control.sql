WITH trials AS (
    SELECT DISTINCT sub_event_name, event_store AS store, event_start_dt, event_end_dt,
           event_start_dt - (event_end_dt - event_start_dt + 1)::INTEGER AS first_day
    FROM ${calendar_rows}
    WHERE event_store_type = '内场' AND sub_event_name IS NOT NULL AND event_store IS NOT NULL
      AND event_start_dt <= event_end_dt AND event_end_dt < DATE '2024-01-29'
), daily AS (
    SELECT store, date_id, sum(net) AS net FROM ${sale_lines} WHERE store IS NOT NULL GROUP BY ALL
), seen AS (
    SELECT t.*, d.net, d.store = t.store AS own, d.date_id >= t.event_start_dt AS during,
           NOT EXISTS (FROM ${campaign_days} c
                       WHERE c.store = d.store AND c.date_id BETWEEN t.first_day AND t.event_end_dt) AS quiet
    FROM trials t LEFT JOIN daily d ON d.date_id BETWEEN t.first_day AND t.event_end_dt
)
SELECT sub_event_name, store, event_start_dt, event_end_dt,
       sum(if(own AND NOT during, net, 0))::DECIMAL(29, 2) AS store_before,
       sum(if(own AND during, net, 0))::DECIMAL(29, 2) AS store_during,
       sum(if(quiet AND NOT during, net, 0))::DECIMAL(29, 2) AS control_before,
       sum(if(quiet AND during, net, 0))::DECIMAL(29, 2) AS control_during,
       CASE WHEN store_before > 0 AND control_before > 0 AND control_during > 0
            THEN store_before::DOUBLE * control_during / control_before END AS expected_sales,
       store_during / expected_sales AS lift_ratio
FROM seen
GROUP BY sub_event_name, store, event_start_dt, event_end_dt
