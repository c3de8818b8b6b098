SELECT DISTINCT *, if(change_type = 'set', wecom_channel_source, NULL) AS held
FROM tag_changes
WHERE union_id IS NOT NULL AND changed_at IS NOT NULL AND change_type IN ('set', 'delete')
