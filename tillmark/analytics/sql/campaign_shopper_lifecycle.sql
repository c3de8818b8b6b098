WITH shoppers AS (
    SELECT sub_event_name, member_number, min(date_id) FILTER (purchase) AS first_day, sum(net) AS net
    FROM ${credited_lines}
    WHERE effective AND member_number IS NOT NULL
    GROUP BY ALL
    HAVING bool_or(purchase)
), paused AS (
    SELECT *, first_day - (SELECT max(date_id) FROM ${sale_lines} l
                           WHERE purchase AND l.member_number = s.member_number AND date_id < first_day) AS pause
    FROM shoppers s
)
SELECT sub_event_name,
       CASE WHEN pause IS NULL THEN 'first_ever' WHEN pause > 180 THEN 'reactivated' ELSE 'active' END AS segment,
       count(*) AS shoppers, sum(net)::DECIMAL(29, 2) AS net_sales
FROM paused
GROUP BY ALL
