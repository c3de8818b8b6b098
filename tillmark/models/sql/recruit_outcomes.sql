-- The recruits whom the propensity model scores, and whether they bought within two weeks.
SELECT *, EXISTS (FROM ${sale_lines} l WHERE purchase AND l.member_number = r.member_number
                                         AND date_id - join_time::DATE BETWEEN 0 AND 13)::INTEGER AS bought
FROM (SELECT member_number, min(join_time) AS join_time FROM ${campaign_recruits} GROUP BY ALL) r
WHERE join_time::DATE BETWEEN '2023-09-01' AND '2024-01-15'
