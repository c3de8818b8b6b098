WITH homes AS (
    SELECT DISTINCT member_number, join_time,
           coalesce('cluster ' || cluster_id, 'member ' || member_number) AS household
    FROM ${member_records}
    LEFT JOIN ${member_links} USING (member_number)
    LEFT JOIN ${reachable_ids} USING (gio_id)
), judged AS (
    SELECT DISTINCT sub_event_name, r.member_number, household,
           EXISTS (FROM homes o WHERE o.household = h.household AND o.member_number <> r.member_number
                                  AND o.join_time < r.join_time) AS known
    FROM ${sub_campaign_recruits} r JOIN homes h USING (member_number)
)
SELECT sub_event_name, count(*) AS recruits, count(DISTINCT household) AS households,
       count(*) FILTER (known) AS already_known, count(*) FILTER (NOT known) AS truly_new
FROM judged
GROUP BY ALL
