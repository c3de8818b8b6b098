SELECT member_detail_id, join_time, eff_reg_store FROM members
