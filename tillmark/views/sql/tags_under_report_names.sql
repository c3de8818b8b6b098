SELECT union_id AS unionId, wecom_channel_source AS latest_wecom_channel_source FROM contact_tags
