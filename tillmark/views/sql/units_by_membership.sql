SELECT sub_event_name, coalesce(sum(COLUMNS('pieces')), 0)::BIGINT FROM ${campaign_transactions} GROUP BY ALL
