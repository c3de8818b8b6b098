WITH firsts AS (
    SELECT *, (SELECT min(date_id) FROM ${sale_lines} l
               WHERE purchase AND l.member_number = r.member_number
                 AND date_id >= join_date AND date_id < DATE '2024-01-29') AS first_day
    FROM ${campaign_recruits} r
    WHERE join_date < DATE '2024-01-29'
), durations AS (
    SELECT *, (coalesce(first_day, DATE '2024-01-28') - join_date)::INTEGER AS days FROM firsts
), steps AS (
    SELECT event_name, days,
           (SELECT count(*) FROM durations o WHERE o.event_name = d.event_name AND o.days >= d.days) AS at_risk,
           count(*) AS buyers
    FROM durations d
    WHERE first_day IS NOT NULL
    GROUP BY event_name, days
)
SELECT *, product(1 - buyers / at_risk) OVER (PARTITION BY event_name ORDER BY days) AS not_yet_bought FROM steps
