SELECT * EXCLUDE (join_date) FROM ${member_id_rows} LEFT JOIN ${member_records} USING (member_number)
