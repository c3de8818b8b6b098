WITH step_one AS (
    SELECT sub_event_name, gio_id, min(happened_at) AS added_at
    FROM ${completed_adds}
    JOIN ${calendar_rows}
      ON upper(store_codes) = event_reg_store AND happened_at::DATE BETWEEN event_start_dt AND event_end_dt
    WHERE sub_event_name IS NOT NULL AND gio_id IS NOT NULL
    GROUP BY ALL
), step_two AS (
    SELECT *, (SELECT min(happened_at) FROM ${completed_registrations} r
               WHERE r.gio_id = s.gio_id AND happened_at BETWEEN added_at AND added_at + INTERVAL 168 HOUR)
              AS registered_at
    FROM step_one s
), step_three AS (
    SELECT *, EXISTS (FROM ${member_links} k JOIN ${sale_lines} USING (member_number)
                      WHERE k.gio_id = s.gio_id AND purchase
                        AND order_paid_time BETWEEN registered_at AND registered_at + INTERVAL 168 HOUR) AS bought
    FROM step_two s
)
SELECT sub_event_name, count(*) AS added, count(registered_at) AS registered, count(*) FILTER (bought) AS purchased,
       median(epoch(registered_at - added_at)) AS median_seconds_to_register
FROM step_three
GROUP BY ALL
