SELECT * EXCLUDE (member_number), NULL::VARCHAR AS latest_wecom_channel_source,
       if(member_detail_id IS NULL, 0, 1) AS is_member, 1 AS is_event_new_member
FROM ${in_store_registrants}
