WITH adds AS (
    SELECT DISTINCT event_id, gio_id, unionId, store_codes, happened_at, nullif(payload ->> 'staff_no', '') AS staff_no
    FROM ${completed_adds}
), wins AS (
    SELECT a.event_id, r.event_id AS registration_id
    FROM ${completed_registrations} r
    JOIN adds a ON a.gio_id = r.gio_id AND r.happened_at BETWEEN a.happened_at AND a.happened_at + INTERVAL 24 HOUR
    QUALIFY row_number() OVER (PARTITION BY r.event_id ORDER BY a.happened_at DESC, a.event_id DESC) = 1
)
SELECT sub_event_name, event_reg_store AS store, staff_no, count(DISTINCT event_id) AS adds,
       count(DISTINCT nullif(unionId, '')) AS contacts,
       count(DISTINCT event_id) FILTER (registration_id IS NOT NULL) AS adds_registered,
       adds_registered / count(DISTINCT event_id) AS registration_rate
FROM adds a
JOIN ${calendar_rows}
  ON upper(store_codes) = event_reg_store AND happened_at::DATE BETWEEN event_start_dt AND event_end_dt
LEFT JOIN wins USING (event_id)
WHERE sub_event_name IS NOT NULL
GROUP BY sub_event_name, event_reg_store, staff_no
