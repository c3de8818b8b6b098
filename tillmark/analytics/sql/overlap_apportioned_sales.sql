WITH shares AS (
    SELECT sub_event_name, net, len(sub_campaigns) AS k, (abs(net)::DECIMAL(29, 2) * 100)::BIGINT AS cents,
           sign(net) * (cents // k + if(list_position(sub_campaigns, sub_event_name) <= cents % k, 1, 0)) AS share
    FROM ${credited_lines}
)
SELECT sub_event_name, count(*) AS lines, count(*) FILTER (k > 1) AS shared_lines,
       sum(net)::DECIMAL(29, 2) AS full_sales, (sum(share)::DECIMAL(29, 0) * 0.01)::DECIMAL(29, 2) AS apportioned_sales
FROM shares
GROUP BY ALL
