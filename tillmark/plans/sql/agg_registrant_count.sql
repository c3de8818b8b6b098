SELECT scope AS event_store_type, count(r.event_store_type) AS report_rows,
       count(DISTINCT member_detail_id) AS registrants,
       count(DISTINCT member_detail_id) FILTER (is_0_1_shopper = 1) AS converted
FROM (VALUES ('内场'), ('外场'), ('all')) scopes(scope)
LEFT JOIN ${campaign_registrations} r ON scope IN (r.event_store_type, 'all')
GROUP BY scope
