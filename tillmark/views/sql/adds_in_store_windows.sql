SELECT event_id, unionId, sub_event_name
FROM ${completed_adds}
JOIN ${calendar_rows}
  ON upper(store_codes) = event_reg_store AND happened_at::DATE BETWEEN event_start_dt AND event_end_dt
WHERE event_store_type = '内场'
