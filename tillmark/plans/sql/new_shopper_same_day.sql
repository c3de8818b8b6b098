WITH judged AS (
    SELECT *, len([n FOR n IN cohort IF event_store_type = '外场' OR n.join_date = date_id]) AS times_new
    FROM ${lines_with_cohort}
)
FROM ${member_split}
