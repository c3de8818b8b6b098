WITH decisive AS (
    FROM ${valid_changes} QUALIFY change_id = max(change_id) OVER (PARTITION BY union_id, changed_at)
), turns AS (
    FROM decisive QUALIFY held IS DISTINCT FROM lag(held) OVER (PARTITION BY union_id ORDER BY changed_at)
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY union_id ORDER BY changed_at) AS valid_to FROM turns
)
SELECT union_id, row_number() OVER (PARTITION BY union_id ORDER BY changed_at) AS version,
       held AS wecom_channel_source, changed_at AS valid_from, valid_to
FROM periods
WHERE held IS NOT NULL
