WITH grouped AS (
    SELECT level, original_order_id, member_number, effective, net,
           unnest(list_distinct([{event_name: if(level >= 1, c.event_name, NULL),
                                  city_cn: if(level >= 2, c.event_store_city, NULL),
                                  sub_event_name: if(level >= 3, c.sub_event_name, NULL),
                                  event_store_type: if(level >= 4, c.event_store_type, NULL)}
                                 FOR c IN covering])) AS names
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS level FROM ${lines_with_campaigns})
)
SELECT level, names.*, count(*) AS lines, count(DISTINCT original_order_id) AS orders,
       count(DISTINCT member_number) FILTER (effective) AS shoppers, sum(net)::DECIMAL(29, 2) AS net_sales
FROM grouped
GROUP BY level, names
