SELECT event_name, member_number, sum(net)::DECIMAL(29, 2) AS sales, count(DISTINCT original_order_id) AS orders
FROM (SELECT *, unnest(campaigns) AS event_name FROM ${lines_with_campaigns})
SEMI JOIN ${campaign_recruits} USING (event_name, member_number)
WHERE effective AND original_order_id IS NOT NULL
GROUP BY ALL
