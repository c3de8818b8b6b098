WITH audiences AS (
    SELECT event_name, list(DISTINCT member_number) AS shoppers
    FROM ${covered_lines}
    WHERE purchase AND member_number IS NOT NULL AND event_name IS NOT NULL
    GROUP BY ALL
)
SELECT a.event_name AS event_name_a, b.event_name AS event_name_b,
       list_unique(a.shoppers || b.shoppers) AS either_shoppers,
       len(list_intersect(a.shoppers, b.shoppers)) AS shared_shoppers
FROM audiences a JOIN audiences b ON a.event_name < b.event_name
