SELECT event_key, happened_at AS event_time, store_codes, unionId, external_userId, add_way, code_name,
       crm_member_id, wecom_channel_source AS latest_wecom_channel_source
FROM ${completed_adds}
LEFT JOIN ${member_id_rows} USING (gio_id)
LEFT JOIN contact_tags ON union_id = unionId
