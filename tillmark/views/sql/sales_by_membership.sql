SELECT sub_event_name, coalesce(sum(COLUMNS('mbr_sales')), 0)::DECIMAL(29, 2) FROM ${campaign_transactions} GROUP BY ALL
