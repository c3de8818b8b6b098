-- The contact adds whose venue is inferred, and what the current tags say about it.
SELECT event_id,
       max(CASE WHEN wecom_channel_source = wecom_tag THEN 1 WHEN wecom_channel_source IS NOT NULL THEN 0 END)
           AS is_offsite
FROM ${completed_adds}
JOIN ${calendar_rows}
  ON upper(store_codes) = event_reg_store AND happened_at::DATE BETWEEN event_start_dt AND event_end_dt
LEFT JOIN contact_tags ON union_id = unionId
WHERE event_store_type = '外场'
GROUP BY event_id, happened_at
HAVING is_offsite IS NULL OR happened_at >= TIMESTAMP '2023-09-01'
