SELECT union_id, wecom_channel_source, updated_at, change_id
FROM (SELECT *, 'set' AS change_type FROM contact_tags WHERE union_id IS NOT NULL
      UNION ALL BY NAME
      SELECT *, changed_at AS updated_at FROM ${valid_changes})
QUALIFY change_type = 'set'
    AND row_number() OVER (PARTITION BY union_id ORDER BY updated_at DESC NULLS LAST, change_id DESC NULLS LAST,
                                                          wecom_channel_source DESC NULLS LAST) = 1
