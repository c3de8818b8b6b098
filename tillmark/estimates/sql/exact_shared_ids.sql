WITH ids(id_kind, id_value) AS (
    SELECT 'member', crm_member_id::BIGINT::VARCHAR
    FROM order_lines
    WHERE regexp_full_match(crm_member_id, '[0-9]{1,18}')
    UNION ALL
    SELECT 'tracking', gio_id FROM event_log WHERE gio_id IS NOT NULL
)
SELECT id_kind, id_value, count(*) AS estimated_rows, (sum(count(*)) OVER (PARTITION BY id_kind))::BIGINT AS total_rows
FROM ids
GROUP BY id_kind, id_value
QUALIFY 100 * estimated_rows >= total_rows
