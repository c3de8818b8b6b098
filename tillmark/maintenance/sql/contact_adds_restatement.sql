WITH merged_tags AS ${contact_tags_upsert},
old_rows AS (SELECT * EXCLUDE (dl_batch_date, dl_load_time) FROM ${campaign_contact_adds}),
new_rows AS (
    WITH contact_tags AS (FROM merged_tags)
    SELECT * EXCLUDE (dl_batch_date, dl_load_time) FROM ${campaign_contact_adds}
)
SELECT 'delete' AS row_change, * FROM (FROM old_rows EXCEPT FROM new_rows)
UNION ALL
SELECT 'insert', * FROM (FROM new_rows EXCEPT FROM old_rows)
