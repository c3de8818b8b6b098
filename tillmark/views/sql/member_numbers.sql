SELECT member_detail_id, member_number FROM ${member_records}
