-- Sale lines times the calendar rows that cover them.
SELECT *
FROM ${sale_lines}
JOIN ${calendar_rows}
  ON till = event_till AND store = event_store AND date_id BETWEEN event_start_dt AND event_end_dt
