WITH periods AS (
    SELECT *, join_date + 30 * period AS first_day, first_day + 29 AS last_day
    FROM (SELECT *, unnest(range((DATE '2024-01-29' - join_date) // 30 + 1))::INTEGER AS period
          FROM ${campaign_recruits})
)
SELECT event_name, period, count(DISTINCT p.member_number) AS recruits,
       count(DISTINCT p.member_number) FILTER (purchase) AS active,
       coalesce(sum(net), 0)::DECIMAL(29, 2) AS net_sales, active / recruits AS retention
FROM periods p
LEFT JOIN ${sale_lines} l ON effective AND l.member_number = p.member_number AND date_id BETWEEN first_day AND last_day
WHERE last_day < DATE '2024-01-29'
GROUP BY event_name, period
