SELECT event_key, happened_at AS event_time, union_id, gio_id, wecom_channel_source AS latest_wecom_channel_source,
       eff_reg_store, join_time, member_detail_id
FROM ${completed_registrations}
LEFT JOIN ${union_id_rows} USING (gio_id)
LEFT JOIN contact_tags USING (union_id)
LEFT JOIN ${member_id_rows} USING (gio_id)
LEFT JOIN ${member_records} USING (member_number)
