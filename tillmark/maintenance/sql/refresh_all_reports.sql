WITH published AS (
    SELECT 'campaign_traffic_daily' AS report, sub_event_name, event_store_type FROM ${campaign_traffic_daily}
    UNION ALL SELECT 'campaign_transactions', sub_event_name, event_store_type FROM ${campaign_transactions}
    UNION ALL SELECT 'campaign_contact_adds', sub_event_name, event_store_type FROM ${campaign_contact_adds}
    UNION ALL SELECT 'campaign_registrations', sub_event_name, event_store_type FROM ${campaign_registrations}
)
SELECT report, count(event_store_type) AS row_count, count(DISTINCT sub_event_name) AS sub_campaigns,
       count(*) FILTER (event_store_type = '外场') AS offsite_rows,
       '20240129' AS dl_batch_date, TIMESTAMP '2024-01-29 08:00:00' AS dl_load_time
FROM (VALUES ('campaign_traffic_daily'), ('campaign_transactions'), ('campaign_contact_adds'),
             ('campaign_registrations')) reports(report)
LEFT JOIN published USING (report)
GROUP BY report
