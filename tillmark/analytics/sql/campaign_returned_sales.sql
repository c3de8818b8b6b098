WITH lines AS ${lines_with_campaigns},
origins AS (
    SELECT member_number, sku_code, date_id, list_distinct(flatten(list(sub_campaigns))) AS sold_by
    FROM lines
    WHERE purchase
    GROUP BY ALL
), charges AS (
    SELECT r.*, unnest(o.sold_by) AS sub_event_name
    FROM lines r
    ASOF JOIN origins o ON r.member_number = o.member_number AND r.sku_code = o.sku_code AND r.date_id > o.date_id
    WHERE r.sales_qty < 0 AND r.date_id - o.date_id <= 60
)
SELECT sub_event_name, count(*) AS return_lines, (-sum(sales_qty))::BIGINT AS returned_units,
       sum(-net)::DECIMAL(29, 2) AS returned_amount,
       sum(if(list_contains(sub_campaigns, sub_event_name), 0, -net))::DECIMAL(29, 2) AS missed_amount
FROM charges
GROUP BY ALL
