WITH readable AS (
    SELECT event_id, event_key, date_trunc('month', received_at)::DATE AS month, payload,
           count(*) OVER (PARTITION BY event_key, date_trunc('month', received_at)) AS taken
    FROM (SELECT DISTINCT * FROM ${decoded_events} WHERE payload IS NOT NULL)
), fields AS (
    SELECT event_key, month, taken, field.key AS payload_key, arg_max(field.type, field.id) AS json_kind
    FROM readable, json_each(payload) field
    GROUP BY event_id, event_key, month, taken, field.key
)
SELECT event_key, month, payload_key,
       CASE WHEN json_kind = 'VARCHAR' THEN 'string'
            WHEN json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_kind) END AS value_type,
       count(*) AS events, count(*) / max(taken) AS share
FROM fields
GROUP BY ALL
