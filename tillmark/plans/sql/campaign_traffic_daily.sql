SELECT event_name, sub_event_name, '内场' AS event_store_type, wecom_tag, event_start_dt, event_end_dt,
       event_brand_store_code, event_original_store_code, event_store_city, event_store_distributor_name,
       date_id, brand_store_code, sum(traffic_amt)::DOUBLE AS traffic,
       '20240129' AS dl_batch_date, TIMESTAMP '2024-01-29 08:00:00' AS dl_load_time
FROM store_daily
LEFT JOIN ${calendar_rows} c
  ON c.event_store_type = '内场' AND upper(brand_store_code) = event_store
 AND date_id BETWEEN event_start_dt AND event_end_dt
WHERE agg_type = 'BRAND' AND distributor <> 'LBR' AND date_id >= DATE '2023-01-01'
GROUP BY ALL
