SELECT * FROM members WHERE member_detail_id IS NOT NULL AND join_time IS NULL
