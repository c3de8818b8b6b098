SELECT sub_event_name, union_id, member_detail_id, join_time, event_time FROM ${off_site_registrants}
UNION
SELECT sub_event_name, NULL, member_detail_id, join_date, NULL FROM ${campaign_joiners}
