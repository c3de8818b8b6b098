WITH placed AS (
    SELECT *, unnest(list_distinct([{name: c.event_name, venue: c.event_store_type} FOR c IN covering])) AS place
    FROM ${lines_with_campaigns}
)
SELECT place.name AS event_name, place.venue AS event_store_type, list(net) AS order_values
FROM (SELECT place, original_order_id, sum(net) AS net
      FROM placed
      WHERE effective AND original_order_id IS NOT NULL AND place.name IS NOT NULL
      GROUP BY ALL)
GROUP BY ALL
