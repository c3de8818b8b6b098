-- Every sale line once per sub-campaign that it is credited to.
SELECT *, unnest(sub_campaigns) AS sub_event_name FROM ${lines_with_campaigns}
