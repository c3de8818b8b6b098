SELECT (2 - grouping(event_name) - grouping(sub_event_name))::INTEGER AS level, event_name, sub_event_name,
       count(DISTINCT member_number) AS shoppers
FROM ${covered_lines}
WHERE purchase AND member_number IS NOT NULL AND event_name IS NOT NULL AND sub_event_name IS NOT NULL
GROUP BY ROLLUP (event_name, sub_event_name)
