SELECT l.*, join_date
FROM ${lines_in_windows} l
LEFT JOIN (SELECT try_cast(member_detail_id AS BIGINT) AS member_number, sub_event_name, join_date
           FROM ${new_member_cohort}
           WHERE regexp_full_match(member_detail_id, '[0-9]{1,18}')) USING (member_number, sub_event_name)
