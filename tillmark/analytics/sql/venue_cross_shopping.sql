WITH registrants AS (
    SELECT DISTINCT sub_event_name, event_store_type AS reg_venue, member_detail_id::BIGINT AS member_number
    FROM ${campaign_registrations}
    WHERE sub_event_name IS NOT NULL AND regexp_full_match(member_detail_id, '[0-9]{1,18}')
), bought AS (
    SELECT member_number, original_order_id, net,
           unnest(list_distinct([{name: c.sub_event_name, venue: c.event_store_type} FOR c IN covering])) AS place
    FROM ${lines_with_campaigns}
    WHERE effective
)
SELECT sub_event_name, reg_venue, if(b.member_number IS NULL, 'none', place.venue) AS buy_venue,
       count(DISTINCT r.member_number) AS members, count(DISTINCT original_order_id) AS orders,
       coalesce(sum(net), 0)::DECIMAL(29, 2) AS net_sales
FROM registrants r
LEFT JOIN bought b ON b.member_number = r.member_number AND place.name = sub_event_name
GROUP BY ALL
