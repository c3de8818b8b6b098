SELECT member_number, DATE '2024-01-29' - max(date_id) AS recency_days, count(DISTINCT date_id) AS purchase_days,
       sum(sales_qty) AS units, avg(if(covering = [], 0, 1)) AS campaign_share
FROM ${lines_with_campaigns}
WHERE purchase AND member_number IS NOT NULL AND date_id < DATE '2024-01-29'
GROUP BY ALL
