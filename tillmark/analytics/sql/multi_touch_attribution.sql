WITH shares AS (
    SELECT code_name, net_sales, pow(0.5, epoch(paid_time - touch_time) / 604800) AS weight,
           weight / sum(weight) OVER (PARTITION BY original_order_id, member_number) AS share
    FROM ${orders_with_touches}
    WHERE net_sales > 0 AND event_id IS NOT NULL
)
SELECT code_name, count(*) AS touches, sum(share) AS credited_orders, sum(share * net_sales) AS credited_sales
FROM shares
GROUP BY ALL
