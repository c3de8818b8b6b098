WITH amounts AS (
    SELECT sub_event_name, net,
           CASE WHEN NOT effective THEN 'void' WHEN member_number IS NULL THEN 'guest' ELSE 'member' END AS kind
    FROM ${credited_lines}
    UNION ALL SELECT sub_event_name, coalesce(sales, 0), 'transactions' FROM ${campaign_transactions}
    UNION ALL SELECT sub_event_name, coalesce(sales, 0), 'registrations' FROM ${campaign_registrations}
    UNION ALL SELECT sub_event_name, 0, 'planned' FROM campaign_calendar
    UNION ALL SELECT sub_event_name, 0, 'planned' FROM legacy_calendar
)
SELECT sub_event_name,
       sum(if(kind IN ('void', 'guest', 'member'), net, 0))::DECIMAL(29, 2) AS line_sales,
       sum(if(kind = 'void', net, 0))::DECIMAL(29, 2) AS non_effective_sales,
       sum(if(kind = 'guest', net, 0))::DECIMAL(29, 2) AS guest_sales,
       sum(if(kind = 'member', net, 0))::DECIMAL(29, 2) AS member_sales,
       sum(if(kind = 'transactions', net, 0))::DECIMAL(29, 2) AS transactions_sales,
       sum(if(kind = 'registrations', net, 0))::DECIMAL(29, 2) AS registrations_sales,
       (transactions_sales - line_sales)::DECIMAL(29, 2) AS transactions_gap,
       (registrations_sales - member_sales)::DECIMAL(29, 2) AS registrations_gap
FROM amounts
WHERE sub_event_name IS NOT NULL
GROUP BY sub_event_name
