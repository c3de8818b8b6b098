SELECT member_detail_id, member_number, sub_event_name
FROM ${campaign_joiners} ANTI JOIN ${off_site_registrants} USING (member_number)
