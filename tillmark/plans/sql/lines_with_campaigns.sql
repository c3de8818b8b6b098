-- Every sale line once, with the list of calendar rows that cover it.
SELECT *,
       list_sort(list_distinct([c.sub_event_name FOR c IN covering])) AS sub_campaigns,
       list_distinct([c.event_name FOR c IN covering]) AS campaigns
FROM (SELECT l.*,
             coalesce((SELECT list(c) FROM ${calendar_rows} c
                       WHERE l.till = c.event_till AND l.store = c.event_store
                         AND l.date_id BETWEEN c.event_start_dt AND c.event_end_dt), []) AS covering
      FROM ${sale_lines} l)
