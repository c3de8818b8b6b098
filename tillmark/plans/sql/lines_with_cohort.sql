-- Selling lines with the list of cohort rows for their member and sub-campaign.
SELECT l.*,
       coalesce((SELECT list(n) FROM ${new_member_cohort} n
                 WHERE n.sub_event_name = l.sub_event_name AND regexp_full_match(n.member_detail_id, '[0-9]{1,18}')
                   AND try_cast(n.member_detail_id AS BIGINT) = l.member_number), []) AS cohort
FROM ${selling_lines} l
