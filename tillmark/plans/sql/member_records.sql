-- Member records with their number and join date.
SELECT *,
       CASE WHEN regexp_full_match(member_detail_id, '[0-9]{1,18}') THEN member_detail_id::BIGINT END AS member_number,
       join_time::DATE AS join_date
FROM members
