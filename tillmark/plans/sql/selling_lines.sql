-- Sale lines times the current off-site rows and the legacy in-store rows that cover them.
SELECT * FROM ${covered_lines} WHERE event_store_type = '外场'
UNION ALL BY NAME
SELECT l.*, event_store_type, event_name, sub_event_name, wecom_tag, event_start_dt, event_end_dt,
       c.brand_store_code AS event_brand_store_code, c.original_store_code AS event_original_store_code
FROM ${sale_lines} l
JOIN legacy_calendar c
  ON l.till = upper(c.brand_store_code) AND l.store = upper(c.original_store_code)
 AND l.date_id BETWEEN c.event_start_dt AND c.event_end_dt
WHERE c.event_store_type = '内场'
