-- Member records times the in-store calendar rows that they joined under.
SELECT *
FROM ${member_records}
JOIN ${calendar_rows}
  ON upper(eff_reg_store) = event_reg_store AND join_date BETWEEN event_start_dt AND event_end_dt
WHERE event_store_type = '内场'
