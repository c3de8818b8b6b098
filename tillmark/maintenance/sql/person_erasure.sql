WITH unions AS (
    SELECT union_id FROM ${valid_changes} WHERE union_id <> ''
    QUALIFY row_number() OVER (PARTITION BY union_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND change_type = 'delete'
), visitors AS (
    SELECT gio_id FROM identities WHERE prop_key = 'id_WMP_unionid' AND prop_value IN (FROM unions)
), spellings AS (
    SELECT id, try_cast(id AS BIGINT) AS number
    FROM (SELECT prop_value AS id FROM identities UNION SELECT member_detail_id FROM members
          UNION SELECT crm_member_id FROM campaign_invitations UNION SELECT crm_member_id FROM order_lines)
    WHERE regexp_full_match(id, '[0-9]{1,18}')
), member_ids AS (
    SELECT id FROM spellings
    WHERE number IN (SELECT number FROM identities JOIN spellings ON id = prop_value
                     WHERE prop_key = 'id_CRM_memberid' AND gio_id IN (FROM visitors))
), marked(source_table, is_due) AS (
    SELECT 'contact_tags', union_id IN (FROM unions) FROM contact_tags
    UNION ALL SELECT 'tag_changes', union_id IN (FROM unions) FROM tag_changes
    UNION ALL SELECT 'members', member_detail_id IN (FROM member_ids) FROM members
    UNION ALL SELECT 'campaign_invitations', crm_member_id IN (FROM member_ids) FROM campaign_invitations
    UNION ALL SELECT 'order_lines', crm_member_id IN (FROM member_ids) FROM order_lines
    UNION ALL SELECT 'event_log', gio_id IN (FROM visitors) OR unionId IN (FROM unions) FROM ${decoded_events}
    UNION ALL SELECT 'identities', gio_id IN (FROM visitors)
                                   OR prop_key = 'id_WMP_unionid' AND prop_value IN (FROM unions)
                                   OR prop_key = 'id_CRM_memberid' AND prop_value IN (FROM member_ids) FROM identities
)
SELECT source_table,
       count(*) FILTER (is_due IS NOT TRUE OR source_table = 'order_lines') AS kept_rows,
       count(*) FILTER (is_due AND source_table <> 'order_lines') AS removed_rows,
       count(*) FILTER (is_due AND source_table = 'order_lines') AS blanked_rows
FROM marked
GROUP BY ALL
