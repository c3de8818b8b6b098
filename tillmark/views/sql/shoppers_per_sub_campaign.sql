SELECT sub_event_name, count(DISTINCT crm_member_id) FILTER (effective) AS shoppers FROM ${credited_lines} GROUP BY ALL
