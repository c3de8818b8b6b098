SELECT member_detail_id, join_date, sub_event_name FROM ${campaign_joiners} WHERE event_store IS NOT NULL
