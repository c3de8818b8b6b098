WITH stored_lines AS (FROM order_lines), stored_calendar AS (FROM campaign_calendar),
as_stored AS (SELECT sub_event_name, count(*) AS lines, sum(net) AS net FROM ${credited_lines} GROUP BY ALL),
as_trimmed AS (
    WITH order_lines AS (
        SELECT * REPLACE (trim(brand_store_code) AS brand_store_code, trim(original_store_code) AS original_store_code)
        FROM stored_lines
    ), campaign_calendar AS (
        SELECT * REPLACE (trim(brand_store_code) AS brand_store_code, trim(original_store_code) AS original_store_code)
        FROM stored_calendar
    )
    SELECT sub_event_name, count(*) AS lines, sum(net) AS net FROM ${credited_lines} GROUP BY ALL
)
SELECT sub_event_name, t.lines - coalesce(s.lines, 0) AS lost_lines,
       (t.net - coalesce(s.net, 0))::DECIMAL(29, 2) AS lost_sales, coalesce(s.net, 0)::DECIMAL(29, 2) AS credited_sales
FROM as_trimmed t LEFT JOIN as_stored s USING (sub_event_name)
WHERE lost_lines > 0
