SELECT * EXCLUDE (member_number) FROM ${member_records}
