WITH trials AS (
    SELECT *, try_cast(crm_member_id AS BIGINT) AS drawn_number
    FROM campaign_invitations
    WHERE regexp_full_match(crm_member_id, '[0-9]{1,18}') AND event_name IS NOT NULL AND drawn_on IS NOT NULL
      AND arm IN ('invited', 'holdout')
    QUALIFY row_number() OVER (PARTITION BY event_name, drawn_number ORDER BY invitation_id) = 1
)
SELECT event_name, drawn_number, contact_route, arm = 'invited' AS is_invited,
       coalesce(sum(net) FILTER (date_id - drawn_on BETWEEN 0 AND 13), 0) AS spend,
       coalesce(sum(net) FILTER (drawn_on - date_id BETWEEN 1 AND 14), 0) AS earlier_spend
FROM trials LEFT JOIN (FROM ${sale_lines} WHERE effective) ON member_number = drawn_number
WHERE drawn_on <= '2024-01-15'
GROUP BY ALL
