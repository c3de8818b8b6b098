SELECT c.*,
       (SELECT count(*) FROM ${sale_lines}
        WHERE till = upper(c.brand_store_code) AND store = upper(c.original_store_code)
          AND date_id BETWEEN c.event_start_dt AND c.event_end_dt) AS lines
FROM campaign_calendar c
WHERE event_store_type = '外场'
