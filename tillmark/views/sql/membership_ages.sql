SELECT member_detail_id, DATE '2024-01-29' AS today, (today - join_date)::INTEGER AS days_as_member
FROM ${member_records}
