WITH codes AS (
    SELECT event_name, code_name, count(DISTINCT nullif(unionId, '')) AS contacts, count(DISTINCT event_id) AS adds
    FROM ${completed_adds}
    JOIN ${calendar_rows}
      ON upper(store_codes) = event_reg_store AND happened_at::DATE BETWEEN event_start_dt AND event_end_dt
    WHERE event_name IS NOT NULL AND code_name IS NOT NULL
    GROUP BY ALL
)
SELECT event_name,
       (row_number() OVER (PARTITION BY event_name ORDER BY contacts DESC, adds DESC, code_name))::INTEGER AS code_rank,
       code_name, contacts, adds, adds / sum(adds) OVER (PARTITION BY event_name) AS add_share
FROM codes
QUALIFY code_rank <= 10
