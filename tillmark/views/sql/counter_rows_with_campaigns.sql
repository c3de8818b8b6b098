SELECT counter_id, date_id, traffic_amt, sub_event_name
FROM ${reported_counter_rows}
LEFT JOIN ${calendar_rows}
  ON event_store_type = '内场' AND upper(brand_store_code) = event_store
 AND date_id BETWEEN event_start_dt AND event_end_dt
