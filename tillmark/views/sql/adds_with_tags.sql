SELECT event_id, unionId, wecom_channel_source AS latest_wecom_channel_source
FROM ${completed_adds} LEFT JOIN contact_tags ON union_id = unionId
